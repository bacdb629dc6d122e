"""Jobs over the wide-column user store: apply mutations, scan rows, look up keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.cells import apply_cell_mutations, cell_versions, multi_get, wide_rows
from tidewater.session import shared_dir
from tidewater.sources.tables import newest_snapshot, read_table

FAMILIES = {
    "info": ["name", "gender", "region", "age"],
    "stat": ["login_cnt", "pay_total", "last_login", "level"],
}


def live_cells(spark: SparkSession, folder: str) -> DataFrame:
    return apply_cell_mutations(read_table(spark, folder, "cell_ops"))


def cell_mutations_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Live cell versions after all mutations, written as a cell table and read back."""
    path = shared_dir(spark, "cell_store")
    live_cells(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def wide_row_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row key with an ``info`` and a ``stat`` struct of newest values."""
    return wide_rows(live_cells(spark, folder), FAMILIES)


def cell_multi_get(spark: SparkSession, folder: str) -> DataFrame:
    """Newest cells of the users in the newest profile snapshot, as family:qualifier maps."""
    users = newest_snapshot(read_table(spark, folder, "profile_snapshots"))
    keys = users.select(F.trim("user_id").alias("rowkey")).where(F.length("rowkey") > 0).distinct()
    asked = read_table(spark, folder, "cell_ops").join(keys, "rowkey", "left_semi")
    return multi_get(keys, apply_cell_mutations(asked))


def cell_versions_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three newest live versions of every cell, ranked."""
    return cell_versions(live_cells(spark, folder), 3).select(
        "rowkey", "family", "qualifier", "version", "value", "rank")
