"""A primary-key table kept on Parquet that honours deletes and replays.

The table stores, per key, its last change: the image, the change position and
whether it was a delete (tombstones are kept, so an older change replayed later
cannot bring a deleted row back).  Applying a batch of changes computes, per
key, the greatest position over the stored row and the new events, and writes
the result as the next version folder; readers take the newest version.
Applying changes that were already applied selects the same winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changelog import keyed_events, last_state
from tidewater.sinks.catalog import write_marker


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    done = {n for n in names if n.startswith("_committed_v=")}
    return sorted(int(n.split("=", 1)[1]) for n in done)


def apply_to_table(spark: SparkSession, path: str, changes: DataFrame, key: str, position: str = "seq") -> int:
    """Apply ``changes`` to the table at ``path``; returns the new version number."""
    events = keyed_events(changes, key, carry=[position]).withColumnRenamed(position, "_pos")
    return apply_events(spark, path, events)


def apply_events(spark: SparkSession, path: str, events: DataFrame) -> int:
    """Apply keyed events (``_key, _delete, _image, _pos``) to the table at ``path``; returns the new version number."""
    versions = _versions(spark, path)
    if versions:
        events = spark.read.parquet(f"{path}/v={versions[-1]}").unionByName(events)
    rec = F.struct("_delete", "_image", "_pos")
    last = events.groupBy("_key").agg(F.max_by(rec, F.col("_pos")).alias("_w")).select("_key", "_w.*")
    version = (versions[-1] + 1) if versions else 0
    last.write.mode("overwrite").parquet(f"{path}/v={version}")
    write_marker(spark, path, f"_committed_v={version}")
    return version


def read_table_rows(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of the table (tombstones removed)."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    stored = spark.read.parquet(f"{path}/v={versions[-1]}")
    return last_state(stored, ["_key"], F.col("_pos"), ["_image"]).select("_key", "_image.*")
