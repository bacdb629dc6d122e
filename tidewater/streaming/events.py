"""Streaming forms of the event jobs: de-duplication with bounded state, the
unwindowed join with state expiry, upsert logs in update mode, refreshed
dimension lookups, backfill then live, and topic positions.

State is always bounded by a watermark: de-duplication keeps an id only until
the watermark passes its event time plus the bound; the join keeps each side
until the watermark is past the join's time range.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import as_of
from tidewater.sinks.topics import to_upsert_log


def dedupe_events(events: DataFrame, bound: str = "3 days", ts_ms: str = "ts_ms", arrival: str = "arrival_ts",
                  late_ms: int = 2 * 86_400_000, ahead_ms: int = 86_400_000) -> DataFrame:
    """Drop redelivered copies of an event id, keeping the first to arrive.

    The id is remembered until the event-time watermark passes its time plus
    ``bound``.  Device clocks can be far off, so the time used for the
    watermark is the event time clamped to ``late_ms`` before and ``ahead_ms``
    after arrival: a broken clock neither stalls nor races the watermark, and
    an event with a clock at zero is not discarded as late.
    """
    timed = events.withColumn("_event_ts", steady_time(ts_ms, arrival, late_ms, ahead_ms))
    return timed.withWatermark("_event_ts", bound).dropDuplicatesWithinWatermark(["event_id"]).drop("_event_ts")


def steady_time(ts_ms: str = "ts_ms", arrival: str = "arrival_ts", late_ms: int = 2 * 86_400_000, ahead_ms: int = 86_400_000) -> Column:
    """Event time kept within ``late_ms`` before and ``ahead_ms`` after arrival, so that a broken clock cannot move the watermark."""
    at = F.unix_millis(F.col(arrival))
    return F.timestamp_millis(F.least(F.greatest(F.col(ts_ms), at - late_ms), at + ahead_ms))


def with_possible_times(events: DataFrame, ahead_ms: int = 60_000) -> DataFrame:
    """Events dated at most ``ahead_ms`` after their arrival.

    A single event from a clock that runs a year ahead would otherwise move the
    watermark past every open window, and all later events would be dropped.
    """
    return events.where(F.col("ts_ms") <= F.unix_millis("arrival_ts") + ahead_ms)


def join_within(orders: DataFrame, pays: DataFrame, ttl: str = "24 hours", ttl_ms: int = 86_400_000) -> DataFrame:
    """Stream-stream join of orders and payments of the same user and item whose
    event times differ by at most ``ttl``; each side's state expires once the
    watermark is ``ttl`` past it.  The watermark follows the steady time of each row."""
    o = orders.select("user_id", "item_id", F.col("seq").alias("order_seq"), F.col("ts_ms").alias("order_ms"),
                      steady_time().alias("order_ts")).withWatermark("order_ts", ttl)
    p = pays.select(F.col("user_id").alias("p_user"), F.col("item_id").alias("p_item"), F.col("seq").alias("pay_seq"),
                    F.col("ts_ms").alias("pay_ms"), steady_time().alias("pay_ts")).withWatermark("pay_ts", ttl)
    span = F.expr(f"INTERVAL {ttl_ms} MILLISECONDS")
    cond = (o["user_id"] == p["p_user"]) & (o["item_id"] == p["p_item"]) & \
        (p["pay_ts"] >= o["order_ts"] - span) & (p["pay_ts"] <= o["order_ts"] + span) & \
        (F.abs(p["pay_ms"] - o["order_ms"]) <= ttl_ms)
    return o.join(p, cond).select("user_id", "item_id", "order_seq", "pay_seq", "order_ms", "pay_ms")


def publish_upsert_log(totals: DataFrame, keys: list[str], values: list[str], out_dir: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write an updating aggregate as keyed upsert records, one folder per batch;
    a later record for a key replaces the earlier one (:func:`compacted`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        to_upsert_log(batch, keys, values).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    w = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def compacted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upsert log after compaction: the last record per key (null values deleted)."""
    log = spark.read.parquet(out_dir)
    last = log.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return last.where(F.col("value").isNotNull())


def enrich_from_snapshots(batch: DataFrame, snapshots: DataFrame, at: str = "arrival_ts") -> DataFrame:
    """Enrich a micro-batch from the snapshot in force at each row's ``at``.

    Called per batch with the snapshots re-read, so a new snapshot applies from
    the next batch and rows already written are not revised.
    """
    versions = snapshots.select("snapshot_ts").distinct()
    found = as_of(batch, versions, [], F.unix_micros(at), F.unix_micros("snapshot_ts"), ["snapshot_ts"], "seq")
    facts = found.withColumn("snapshot_ts", F.col("_asof.snapshot_ts")).drop("_asof")
    return facts.join(snapshots.select("snapshot_ts", "user_id", "region", "club"), ["snapshot_ts", "user_id"], "left")


def backfill_then_live(spark: SparkSession, history: DataFrame, live: DataFrame, staging: str,
                       checkpoint: str) -> StreamingQuery:
    """Append all history to ``staging`` first, then start the live stream into it.

    Downstream jobs read ``staging`` as one stream, so live rows never overtake
    history and cannot make it late.
    """
    history.withColumn("source", F.lit("history")).write.mode("overwrite").parquet(f"{staging}/history")
    q = (live.withColumn("source", F.lit("live")).writeStream.format("parquet")
         .option("path", f"{staging}/live").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return q


def kafka_positions(topic: str, partitions: list[int], start_ms: int) -> dict[str, str]:
    """Kafka source options reading only ``partitions`` of ``topic`` from the first
    record at or after ``start_ms`` (later runs resume from the checkpoint)."""
    return {
        "assign": json.dumps({topic: partitions}),
        "startingOffsetsByTimestamp": json.dumps({topic: {str(p): start_ms for p in partitions}}),
    }


def top_items_at_window_end(views: DataFrame, out_dir: str, checkpoint: str, size: str = "20 seconds",
                            slide: str = "10 seconds", delay: str = "0 seconds", n: int = 3,
                            available_now: bool = True) -> StreamingQuery:
    """The ``n`` most viewed items per sliding window, emitted once per window.

    Counts per (window, item) run in append mode, so a window's counts leave
    the state store exactly once, when the watermark passes its end plus
    ``delay``; each micro-batch then ranks the windows it received (a stream
    cannot rank with ``row_number`` itself) and writes them to its own folder.
    Views dated after their arrival are left out (:func:`with_possible_times`).
    """
    from pyspark.sql import Window

    timed = with_possible_times(views).withColumn("_ts", F.timestamp_millis("ts_ms")).withWatermark("_ts", delay)
    counts = timed.groupBy(F.window("_ts", size, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("views"))

    def write(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("w").orderBy(F.col("views").desc(), F.col("item_id").asc())
        ranked = batch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        ranked.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("rank").cast("int"), "item_id", "views") \
            .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    q = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (q.trigger(availableNow=True) if available_now else q.trigger(processingTime="5 seconds")).start()


def sessions_stream(events: DataFrame, keys: list[str], gap: str = "2 seconds", delay: str = "1 minute") -> DataFrame:
    """Per-key sessions of a stream (events with ``ts_ms`` and ``arrival_ts``), closed
    when the watermark passes the last event plus ``gap``; append mode emits each once.
    Events dated after their arrival are left out (:func:`with_possible_times`)."""
    timed = with_possible_times(events).withColumn("_ts", F.timestamp_millis("ts_ms")).withWatermark("_ts", delay)
    out = timed.groupBy(*keys, F.session_window("_ts", gap).alias("s")).agg(F.count(F.lit(1)).alias("events"))
    return out.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "events")
