"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import shared_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that a lost executor costs no earlier step."""
    conf, path = df.sparkSession.conf, shared_dir(df.sparkSession, name)
    before = conf.get(_FREE_SHUFFLES, None)
    # Nobody reads what was shuffled for the table once it is written, and it may take more disk than the table.
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(_FREE_SHUFFLES) if before is None else conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
