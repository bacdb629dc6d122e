"""Partitioned tables in the session catalog: create, register, publish, retain.

Data is written as Parquet folders ``col=value/...`` by Spark's partitioned
writer with dynamic partition overwrite, so re-running a load replaces exactly
the partitions it writes.  The catalog table is external (its files are never
removed by dropping a partition), and only registered partitions are visible
to readers, so registering a partition is what publishes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DATABASE = "tidewater"


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, name: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], max_records: int | None = None) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing only
    the partitions present in ``df``.

    The rebalance hint lets adaptive execution size the write tasks by the
    partition columns: small partitions are coalesced into few files and a
    large one is split over several tasks instead of one.
    """
    w = df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w.partitionBy(*partition_cols).parquet(path)


def create_external_table(spark: SparkSession, table: str, df: DataFrame, path: str,
                          partition_cols: list[str]) -> None:
    """Register an external Parquet table over ``path`` with ``df``'s schema."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = ", ".join(partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY ({parts}) "
              f"LOCATION '{path}'")


def _spec(values: dict[str, str]) -> str:
    return ", ".join(f"{k}='{v}'" for k, v in values.items())


def add_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]]) -> None:
    """Register partitions (idempotent)."""
    if not specs:
        return
    parts = " ".join(f"PARTITION ({_spec(s)})" for s in specs)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")


def drop_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]]) -> None:
    """Unregister partitions; the files of an external table stay where they are."""
    for s in specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_spec(s)})")


def write_marker(spark: SparkSession, folder: str, name: str = "_SUCCESS") -> None:
    """Create an empty marker file in ``folder`` through the cluster file system."""
    write_markers(spark, [folder], name)


def write_markers(spark: SparkSession, folders: list[str], name: str = "_SUCCESS") -> None:
    """Create an empty marker file in each folder (one file-system handle for all)."""
    if not folders:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(folders[0]).getFileSystem(conf)
    for folder in folders:
        fs.createNewFile(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}"))


def marker_exists(spark: SparkSession, folder: str, name: str = "_SUCCESS") -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    return bool(path.getFileSystem(conf).exists(path))
