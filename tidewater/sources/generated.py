"""Generated rows for load tests and demos, from ``spark.range``.

Columns are derived from the row id with hashes, so a run is reproducible and
spreads evenly over partitions.  The streaming form uses the ``rate`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_rows(spark: SparkSession, rows: int, ints: dict[str, tuple[int, int]],
                  strings: dict[str, int], partitions: int | None = None) -> DataFrame:
    """``rows`` rows: each ``ints`` column bounded to ``[lo, hi]``, each ``strings``
    column a fixed-length hex text, all derived from the row id."""
    df = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    cols = [F.col("id")]
    for i, (name, (lo, hi)) in enumerate(ints.items()):
        cols.append((F.pmod(F.xxhash64(F.col("id"), F.lit(i)), F.lit(hi - lo + 1)) + lo).alias(name))
    for name, length in strings.items():
        text = F.concat(F.md5(F.concat(F.col("id").cast("string"), F.lit(name))),
                        F.sha2(F.concat(F.lit(name), F.col("id").cast("string")), 256))
        cols.append(F.substring(text, 1, length).alias(name))
    return df.select(*cols)


def generate_stream(spark: SparkSession, rows_per_second: int, ints: dict[str, tuple[int, int]],
                    strings: dict[str, int]) -> DataFrame:
    """The same columns on a stream of ``rows_per_second`` rows from the rate source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load() \
        .withColumnRenamed("value", "id")
    cols = [F.col("id"), F.col("timestamp")]
    for i, (name, (lo, hi)) in enumerate(ints.items()):
        cols.append((F.pmod(F.xxhash64(F.col("id"), F.lit(i)), F.lit(hi - lo + 1)) + lo).alias(name))
    for name, length in strings.items():
        cols.append(F.substring(F.md5(F.concat(F.col("id").cast("string"), F.lit(name))), 1, length).alias(name))
    return rate.select(*cols)
