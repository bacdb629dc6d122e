"""Relational tables read in parallel range-partitioned scans.

Spark splits ``[lower, upper]`` of a numeric ``column`` into ``partitions``
strides and runs one query per stride (the first and last strides are open, so
no row is missed); ``fetchsize`` bounds the rows per round trip.  Bounds are
taken from the table itself when not given, with one small ``min``/``max``
query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, props: dict | None = None) -> tuple:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props or {}).first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, partitions: int,
              lower: int | None = None, upper: int | None = None, fetch_size: int = 1000,
              props: dict | None = None) -> DataFrame:
    """Scan ``table`` in ``partitions`` parallel range reads on ``column``."""
    props = dict(props or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=partitions, properties=props)
