"""Readers for the Parquet tables a job starts from.

Every job takes the folder that holds ``<name>.parquet`` files.  Readers only
declare the scan; filters and projections written after them reach the Parquet
reader through Catalyst (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as stored.

    Jobs define days and hours in UTC, so reading a table also sets the
    session time zone to UTC.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def once_by(df: DataFrame, *cols: str) -> DataFrame:
    """Drop whole-row redeliveries identified by ``cols`` (any copy is kept).

    For tables whose columns can all be grouping keys prefer :func:`once`,
    which de-duplicates with a hash aggregate instead of a sort.
    """
    return df.dropDuplicates(list(cols))


def once(df: DataFrame, cols: list | None = None) -> DataFrame:
    """Drop whole-row redeliveries, keeping the ``cols`` needed downstream.

    Copies of a delivery agree on every column, so ``distinct`` over any
    projection that includes the delivery id is exact.  It runs as a hash
    aggregate with map-side partial de-duplication, shuffles only the projected
    columns, and gives identical subtrees wherever the same projection is used
    twice, so Spark reuses one shuffle for both.
    """
    return (df.select(*cols) if cols else df).distinct()


def actions(spark: SparkSession, folder: str, cols: list | None = None) -> DataFrame:
    """User behaviour events, one row per delivery ``seq`` (``cols`` must include it)."""
    return once(read_table(spark, folder, "actions"), cols)


def actions_of(spark: SparkSession, folder: str, *kinds: str, cols: list | None = None) -> DataFrame:
    """Events of the given ``action`` kinds, one row per ``seq``.

    The kind filter is applied before de-duplication so it is pushed into the
    Parquet scan.
    """
    raw = read_table(spark, folder, "actions").where(F.col("action").isin(*kinds))
    return once(raw, cols)


def actions_rows(spark: SparkSession, folder: str, *kinds: str, cols: list | None = None) -> DataFrame:
    """Events as delivered, copies included, optionally of some ``action`` kinds.

    For jobs that remove the copies inside a later shuffle they need anyway
    (:func:`tidewater.operators.scan.prepare` with ``dedupe``).
    """
    raw = read_table(spark, folder, "actions")
    if kinds:
        raw = raw.where(F.col("action").isin(*kinds))
    return raw.select(*cols) if cols else raw


def row_changes(spark: SparkSession, folder: str, cols: list | None = None) -> DataFrame:
    """Decoded database changes, one row per log position ``seq`` (``cols`` must include it)."""
    return once(read_table(spark, folder, "row_changes"), cols)


def log_records(spark: SparkSession, folder: str, topic: str | None = None,
                topic_prefix: str | None = None) -> DataFrame:
    """Archived message-log records, optionally of one topic or topic prefix."""
    df = read_table(spark, folder, "log_records")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if topic_prefix is not None:
        df = df.where(F.col("topic").startswith(topic_prefix))
    return df


def newest_snapshot(profiles: DataFrame) -> DataFrame:
    """Rows of the newest full dump in a table of profile snapshots."""
    newest = profiles.agg(F.max("snapshot_ts").alias("_newest"))
    return profiles.join(newest, profiles["snapshot_ts"] == newest["_newest"], "left_semi")
