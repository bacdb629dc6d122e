"""Streaming forms of keyed counts, landed-file ingest, versioned rules and
exactly-once publication.

Every query takes a checkpoint folder; stopping and starting again with the
same folder resumes source positions and state, so results equal one
uninterrupted run.  Sinks write through ``foreachBatch`` into one folder per
batch id (or publish with a commit marker), so a batch replayed after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.rules import label_by_versioned_rule
from tidewater.sources.text import parse_delimited

ACTION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("item_id", T.StringType()), T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("apm", T.IntegerType()), T.StructField("channel", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("props", T.StringType()),
])


def _writer(df: DataFrame, checkpoint: str, mode: str, available_now: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")


def read_actions(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def keyed_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 dedupe_bound: str = "2 days", available_now: bool = True,
                 max_files: int | None = None) -> StreamingQuery:
    """Running events per (user, action), resumable from ``checkpoint``.

    Redelivered rows (same ``seq``) are dropped with state bounded by the
    arrival-time watermark; the counts are state in the checkpoint.  Each batch
    writes the counts it changed to its own folder; :func:`current_counts`
    reads the newest count per key.
    """
    events = read_actions(spark, source_dir, max_files).withWatermark("arrival_ts", dedupe_bound) \
        .dropDuplicatesWithinWatermark(["seq"])
    counts = events.groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _writer(counts, checkpoint, "update", available_now).foreachBatch(write).start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(out_dir)
    best = log.groupBy("user_id", "action").agg(F.max_by("events", "batch_id").alias("events"))
    return best


def ingest_landed_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                        fields: dict[str, str], available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """Read new text files as a stream, one record per file, split into numbered
    lines, parse them with ``fields``, and write rows and quarantined lines.

    The file source records the files it has read in the checkpoint, so no file
    is read twice; each batch replaces its own output folders.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.text(landing_dir, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    lines = lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("line", "\r$", "").alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, bad = parse_delimited(batch, fields, keep=["file_name", "line_no"])
        rows.write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    return _writer(lines, checkpoint, "append", available_now).foreachBatch(write).start()


def label_readings(spark: SparkSession, source_dir: str, rules_path: str, rule_name: str, out_dir: str,
                   checkpoint: str, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Label heartbeat readings with the rule version in force at arrival; the
    rule table is re-read for every micro-batch, so new versions apply at once."""
    beats = read_actions(spark, source_dir, max_files).where(F.col("action") == "heartbeat") \
        .select("seq", "apm", "arrival_ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        rules = spark.read.parquet(rules_path).where(F.col("rule_name") == rule_name)
        out = label_by_versioned_rule(batch, rules, F.col("apm"), F.unix_millis("arrival_ts"))
        out.select("seq", "apm", "version", "label").write.mode("overwrite") \
            .parquet(f"{out_dir}/batch_id={batch_id}")

    return _writer(beats, checkpoint, "append", available_now).foreachBatch(write).start()


def publish_payments(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Payments published batch by batch, each exactly once (see
    :func:`tidewater.plans.loads.publish_batch`).  Positions are remembered for
    three days of arrival time, so a copy in a later file is dropped too."""
    from tidewater.plans.loads import publish_batch

    pays = read_actions(spark, source_dir, max_files).where(F.col("action") == "pay") \
        .withWatermark("arrival_ts", "3 days").dropDuplicatesWithinWatermark(["seq"]) \
        .select("event_id", "seq", "user_id", "item_id", "amount", "ts_ms")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, target, batch_id)

    return _writer(pays, checkpoint, "append", available_now).foreachBatch(write).start()


def order_log_partitions(spark: SparkSession, source_dir: str, path: str, table: str, checkpoint: str,
                         delay_ms: int = 5000, commit_delay_ms: int = 60_000, available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    """Stream order-log records into ``dt``/``hr`` partitions and publish each hour
    once the watermark (greatest ``log_ts`` so far minus ``delay_ms``) passes the
    hour's start plus ``commit_delay_ms``.

    Each micro-batch writes its rows under ``dt=/hr=/batch=`` (a replayed batch
    replaces its own folders, so no row is written twice), quarantines bad
    records with their offsets, and records the hours it wrote and the greatest
    time it saw.  Publishing registers the hour's batch folders in the catalog
    and writes a success marker in the hour folder; late rows are still
    written, and their folders are registered at the next batch.
    """
    from tidewater.plans.loads import parse_order_log
    from tidewater.session import use_utc
    from tidewater.sinks.catalog import (
        add_partitions,
        create_external_table,
        ensure_database,
        write_markers,
        write_partitioned,
    )
    from tidewater.streaming.warehouse import LOG_RECORD_SCHEMA

    use_utc(spark)
    reader = spark.readStream.schema(LOG_RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    records = reader.parquet(source_dir).where(F.col("topic") == "order_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, bad = parse_order_log(batch)
        rows = rows.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            write_partitioned(rows, f"{path}/data", ["dt", "hr", "batch"])
            bad.write.mode("overwrite").parquet(f"{path}/quarantine/batch={batch_id}")
            rows.groupBy("dt", "hr", "batch").agg(F.max("log_ts").alias("max_ts")) \
                .write.mode("overwrite").parquet(f"{path}/_written/batch_id={batch_id}")
            ensure_database(spark)
            create_external_table(spark, table, rows, f"{path}/data", ["dt", "hr", "batch"])
        finally:
            rows.unpersist()
        written = spark.read.parquet(f"{path}/_written")
        earlier = F.when(F.col("batch_id") < batch_id, F.col("max_ts"))
        seen = written.agg(F.unix_millis(F.max("max_ts")).alias("now"), F.unix_millis(F.max(earlier)).alias("before")).first()
        if seen.now is None:
            return
        due = F.unix_millis(F.to_timestamp(F.concat_ws(" ", "dt", "hr"), "yyyy-MM-dd HH")) + commit_delay_ms + delay_ms
        # What was due before this batch is published already, unless this batch has added to it.
        new = (F.col("batch_id") == batch_id) | (F.lit(True) if seen.before is None else due > seen.before)
        ready = written.where((due <= seen.now) & new).select("dt", "hr", "batch").distinct().collect()
        add_partitions(spark, table, [{"dt": r.dt, "hr": r.hr, "batch": str(r.batch)} for r in ready])
        write_markers(spark, sorted({f"{path}/data/dt={r.dt}/hr={r.hr}" for r in ready}))

    return _writer(records, checkpoint, "append", available_now).foreachBatch(write).start()
