"""The warehouse job as a Structured Streaming query.

Login and recharge records are read as a stream with a declared schema, parsed
with declared JSON schemas (unparseable records skipped), unioned and
aggregated per user and 5-second event-time window with a watermark, in update
mode.  One ``foreachBatch`` writes both outputs of the same micro-batch:

* the summary as an update log, one folder per batch id (a retried batch
  replaces its own folder, so nothing is counted twice);
* the same updates enriched with the newest profile snapshot, read afresh for
  every batch.

The current tables are the newest update per (user, window) over all batch
folders.  Stopping and restarting from the checkpoint resumes state and source
positions.

:func:`start_additive` is the form for tables that must count every record,
however late or misdated: it keeps no state and no watermark.  Each micro-batch
writes its own counts, and :func:`totals` adds them up on reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.activity import activity_summary, enrich, tag_events
from tidewater.plans.warehouse import DW_ACTIVITY_SUMMARY_SQL, parse_logins, parse_recharges, summary_from_records
from tidewater.session import shared_dir
from tidewater.sources.tables import log_records, newest_snapshot, table_path

LOG_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("ts_ms", T.LongType()),
])
KEYS = ["user_id", "window_start"]
AHEAD_MS = 60_000


def stream_summary(records: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Streaming summary: event-time watermark ``lateness`` behind the latest record.

    Events dated over a minute after their own record are left out: one of them
    would move the watermark past every open window.
    """
    logins = records.where(F.col("topic") == "user_login")
    recharges = records.where(F.col("topic") == "user_recharge")
    possible = F.unix_millis("ts") <= F.col("ts_ms") + AHEAD_MS
    events = tag_events(parse_logins(logins, keep=("ts_ms",)).where(possible),
                        parse_recharges(recharges, keep=("ts_ms",)).where(possible)).withWatermark("ts", lateness)
    return activity_summary(events, size="5 seconds", sentinels=True)


def start(spark: SparkSession, source_dir: str, profiles_path: str, out_dir: str, checkpoint: str,
          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Run the warehouse stream from Parquet record files in ``source_dir``."""
    reader = spark.readStream.schema(LOG_RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    records = reader.parquet(source_dir).where(F.col("topic").isin("user_login", "user_recharge"))
    return _write_both(spark, stream_summary(records), profiles_path, out_dir, checkpoint, available_now)


def start_additive(spark: SparkSession, source_dir: str, profiles_path: str, out_dir: str, checkpoint: str,
                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Run the warehouse stream without state: each micro-batch is summarised alone, for :func:`totals` to add up."""
    reader = spark.readStream.schema(LOG_RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    records = reader.parquet(source_dir).where(F.col("topic").isin("user_login", "user_recharge"))
    return _write_both(spark, records, profiles_path, out_dir, checkpoint, available_now, summary_from_records)


def _write_both(spark: SparkSession, stream: DataFrame, profiles_path: str, out_dir: str, checkpoint: str, available_now: bool,
                summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Write each micro-batch to both tables, in folders named by its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = summarise(batch).persist()
        try:
            batch.write.mode("overwrite").parquet(f"{out_dir}/summary/batch_id={batch_id}")
            dim = newest_snapshot(spark.read.parquet(profiles_path))
            enrich(batch, dim, "user_id", ["gender", "region"]) \
                .write.mode("overwrite").parquet(f"{out_dir}/enriched/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def current(spark: SparkSession, out_dir: str, table: str = "summary") -> DataFrame:
    """The table as of the last batch: the newest update per (user, window)."""
    log = spark.read.parquet(f"{out_dir}/{table}")
    cols = [c for c in log.columns if c != "batch_id"]
    best = log.groupBy(*KEYS).agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in KEYS]),
                                           F.col("batch_id")).alias("_r"))
    return best.select(*KEYS, "_r.*").select(*cols)


def totals(spark: SparkSession, out_dir: str, table: str = "summary") -> DataFrame:
    """The table written by :func:`start_additive`: the counts of all batches added up per user and window."""
    log = spark.read.parquet(f"{out_dir}/{table}")
    profile = [c for c in ("gender", "region") if c in log.columns]
    newest = [F.max_by(c, "batch_id").alias(c) for c in profile]
    return log.groupBy("user_id", "window_start", "window_end").agg(
        F.sum("logins").alias("logins"), F.min("first_login").alias("first_login"), F.max("last_login").alias("last_login"),
        F.sum("recharges").alias("recharges"), F.min("first_recharge").alias("first_recharge"),
        F.max("last_recharge").alias("last_recharge"), F.sum("recharge_amount").alias("recharge_amount"), *newest)


def warehouse_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Both warehouse tables after a run that was stopped partway and resumed from its checkpoint.

    The log is first landed as many files in record order, since a stream advances by whole files.
    """
    root = shared_dir(spark, "warehouse_stream")
    files = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    log_records(spark, folder).where(F.col("topic").isin("user_login", "user_recharge")) \
        .repartitionByRange(files, "ts_ms").write.parquet(f"{root}/landed")

    def run(**options) -> StreamingQuery:
        return start_additive(spark, f"{root}/landed", table_path(folder, "profile_snapshots"), f"{root}/tables",
                              f"{root}/checkpoint", max_files=files // 4, **options)

    partway = run(available_now=False)
    while partway.isActive and not partway.recentProgress:
        partway.awaitTermination(1)
    partway.stop()
    run().awaitTermination()
    no_profile = [F.lit(None).cast("string").alias(c) for c in ("gender", "region")]
    summary = totals(spark, f"{root}/tables").select(F.lit("summary").alias("sink"), "*", *no_profile)
    return summary.unionByName(totals(spark, f"{root}/tables", "enriched").select(F.lit("enriched").alias("sink"), "*"))


WAREHOUSE_STREAM_RESTART_SQL = f"""
WITH w AS ({DW_ACTIVITY_SUMMARY_SQL})
SELECT 'summary' AS sink, w.* REPLACE (NULL AS gender, NULL AS region) FROM w
UNION ALL SELECT 'enriched', w.* FROM w
"""
