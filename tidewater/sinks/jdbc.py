"""Keyed upserts into a relational table.

A batch of changes is reduced to the last change per key (set-based, in
Spark), written in parallel to a staging table, and applied with one
set-based statement pair in the database: delete the staged keys, then insert
the staged rows that are not deletes.  Run from ``foreachBatch``, a replayed
batch stages and applies the same rows again, leaving the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changelog import keyed_events


def last_changes(changes: DataFrame, key: str, columns: list[str], position: str = "seq") -> DataFrame:
    """Per key the last change: image columns and ``_delete``."""
    ev = keyed_events(changes, key, carry=[position])
    rec = F.struct(F.col("_delete"), F.col("_image"))
    last = ev.groupBy("_key").agg(F.max_by(rec, F.col(position)).alias("_w"))
    return last.select(F.col("_key").alias(key), F.col("_w._delete").alias("_delete"),
                       *[F.col(f"_w._image.{c}").alias(c) for c in columns if c != key])


def upsert_jdbc(spark: SparkSession, changes: DataFrame, url: str, table: str, key: str, columns: list[str],
                props: dict | None = None, partitions: int = 8) -> None:
    """Apply ``changes`` to ``table`` by primary ``key``: upserts replace, deletes remove."""
    props = dict(props or {})
    staging = f"{table}_staging"
    staged = last_changes(changes, key, columns).repartition(partitions)
    staged.withColumn("_delete", F.col("_delete").cast("int")) \
        .write.mode("overwrite").jdbc(url, staging, properties=props)
    cols = ", ".join([key, *[c for c in columns if c != key]])
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging})")
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} WHERE _delete = 0")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
