"""SQL over named frames and explicit redistribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register ``frames`` as temporary views under their names and run ``sql``.

    Views can be layered: a later view may be a query over earlier ones.  The
    statement is Spark SQL; the resulting plan is the same as the DataFrame form.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def redistribute(df: DataFrame, how: str, n: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Repartition explicitly: ``hash`` by columns, ``range`` by columns,
    ``round_robin`` evenly, ``coalesce`` to fewer partitions without a shuffle,
    or ``by_id`` with the partition number given by a column's value."""
    by = by or []
    if how == "hash":
        return df.repartition(n, *by) if n else df.repartition(*by)
    if how == "range":
        return df.repartitionByRange(n, *by) if n else df.repartitionByRange(*by)
    if how == "round_robin":
        return df.repartition(n)
    if how == "coalesce":
        return df.coalesce(n)
    if how == "by_id":
        return df.repartitionById(n, F.col(by[0]).cast("int"))
    raise ValueError(f"unknown redistribution {how!r}")
