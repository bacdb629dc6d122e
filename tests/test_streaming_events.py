"""Streaming event jobs and writers compared with their batch forms."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tidewater.plans import columns, joins, lateness
from tidewater.sources.tables import read_table
from tidewater.streaming import events as sev
from tidewater.streaming.jobs import ACTION_SCHEMA


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _stream_files(spark, df, order_col, parts, folder):
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(df, out, ckpt):
    (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
     .trigger(availableNow=True).start().awaitTermination())


def test_dedupe_stream(spark, sf, tmp_path):
    acts = read_table(spark, sf, "actions")
    stream = _stream_files(spark, acts, "seq", 3, str(tmp_path / "src"))
    _run(sev.dedupe_events(stream),
         str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out"))
    ids = [r.event_id for r in got.select("event_id").collect()]
    assert len(ids) == len(set(ids)) == acts.select("event_id").distinct().count()


def test_ttl_join_stream_in_time_order(spark, sf, tmp_path):
    acts = read_table(spark, sf, "actions")
    stream = _stream_files(spark, acts, "ts_ms", 3, str(tmp_path / "src"))
    pairs = sev.join_within(stream.where("action = 'order' AND item_id IS NOT NULL").dropDuplicates(["seq"]),
                            stream.where("action = 'pay' AND item_id IS NOT NULL").dropDuplicates(["seq"]))
    _run(pairs, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).dropDuplicates(["order_seq", "pay_seq"])
    assert_same(spark_rows(got), spark_rows(joins.stream_join_ttl(spark, sf)))


def test_backfill_then_live_stream(spark, sf, tmp_path):
    from tidewater.plans.loads import backfill_then_live

    acts = read_table(spark, sf, "actions")
    switch = F.to_timestamp(F.lit("2026-03-09 00:00:00"))
    stream = _stream_files(spark, acts, "seq", 2, str(tmp_path / "src"))
    live = stream.where(F.col("arrival_ts") >= switch + F.expr("INTERVAL 1 MILLISECOND"))
    sev.backfill_then_live(spark, acts.where(F.col("arrival_ts") < switch + F.expr("INTERVAL 1 MILLISECOND")), live, str(tmp_path / "stage"),
                           str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "stage/history")).unionByName(spark.read.parquet(str(tmp_path / "stage/live")))
    assert_same(spark_rows(got), spark_rows(backfill_then_live(spark, sf)))


def test_refreshing_lookup_per_batch(spark, sf):
    recharges = read_table(spark, sf, "actions").where("action = 'recharge'").dropDuplicates(["seq"]) \
        .select("seq", "user_id", "arrival_ts")
    got = sev.enrich_from_snapshots(recharges, read_table(spark, sf, "profile_snapshots"))
    assert_same(spark_rows(got.select("seq", "user_id", "snapshot_ts", "region", "club")),
                spark_rows(joins.refreshing_dimension_lookup(spark, sf)))


def test_kafka_positions():
    opts = sev.kafka_positions("user_login", [0, 1, 2], 1_773_014_400_000)
    assert opts["assign"] == '{"user_login": [0, 1, 2]}'
    assert '"2": 1773014400000' in opts["startingOffsetsByTimestamp"]


def test_lateness_emissions(spark, sf):
    em = lateness.window_with_lateness_emissions(spark, sf)
    final = em.groupBy("user_id", "window_start").agg(F.max_by("total", "seq").alias("total"),
                                                      F.count_if(F.col("emission") == "revision").alias("revisions"))
    want = lateness.window_with_lateness(spark, sf).select("user_id", "window_start", "total", "revisions")
    assert_same(spark_rows(final), spark_rows(want))


def test_order_log_stream_publishes_hours(spark, sf, tmp_path):
    from tidewater.plans.loads import parse_order_log, ready_partitions
    from tidewater.streaming.jobs import order_log_partitions

    recs = read_table(spark, sf, "log_records").where("topic = 'order_log'")
    src = str(tmp_path / "src")
    ranked = recs.withColumn("_p", F.ntile(3).over(Window.orderBy("partition", "offset")))
    for i in (1, 2, 3):
        ranked.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(src)
    path, table = str(tmp_path / "order_log"), "tidewater.order_log_stream_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    order_log_partitions(spark, src, path, table, str(tmp_path / "ck"), max_files=1).awaitTermination()
    rows, _ = parse_order_log(recs)
    data = spark.read.schema(rows.withColumn("batch", F.lit(0).cast("long")).schema).parquet(f"{path}/data") \
        .select(*rows.columns)
    assert_same(spark_rows(data), spark_rows(rows))
    ready = {(p["dt"], p["hr"]) for p in ready_partitions(rows)}
    published = {tuple(x.split("=")[1] for x in r[0].split("/")[:2]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert published == ready
    for d, h in ready:
        assert os.path.exists(f"{path}/data/dt={d}/hr={h}/_SUCCESS")
    shown = spark.table(table).drop("batch")
    hours = spark.createDataFrame(sorted(ready), "dt string, hr string")
    assert_same(spark_rows(shown.select(*rows.columns)), spark_rows(rows.join(hours, ["dt", "hr"], "left_semi").select(*rows.columns)))


def _sorted_with_sentinel(spark, df, folder, parts=3):
    """Write rows in event-time order, then one far-future row that moves the
    watermark past every real window (made up for the test)."""
    from pyspark.sql import Row

    _stream_files(spark, df, "ts_ms", parts, folder)
    last = df.orderBy(F.col("ts_ms").desc()).limit(1).collect()[0].asDict()
    last.update({"seq": -1, "user_id": "sentinel", "item_id": "sentinel", "ts_ms": 4_102_444_800_000,
                 "arrival_ts": dt.datetime(2100, 1, 1)})
    spark.createDataFrame([Row(**last)], df.schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_top_items_stream_emits_each_window_once(spark, sf, tmp_path):
    views = read_table(spark, sf, "actions").where("action = 'view' AND item_id IS NOT NULL").dropDuplicates(["seq"])
    stream = _sorted_with_sentinel(spark, views, str(tmp_path / "src"))
    sev.top_items_at_window_end(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).drop("batch_id")
    counts = sev.with_possible_times(views).groupBy(F.window(F.timestamp_millis("ts_ms"), "20 seconds", "10 seconds").alias("w"), "item_id") \
        .agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("w").orderBy(F.col("views").desc(), F.col("item_id").asc())
    want = counts.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("rank").cast("int"),
        "item_id", "views")
    assert_same(spark_rows(got), spark_rows(want))


def test_sessions_stream_matches_batch(spark, sf, tmp_path):
    from tidewater.plans.windows import session_window

    acts = read_table(spark, sf, "actions").dropDuplicates(["seq"])
    stream = _sorted_with_sentinel(spark, acts, str(tmp_path / "src"))
    out = sev.sessions_stream(stream, ["user_id"], "2 seconds")
    (out.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck"))
     .trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(str(tmp_path / "out")).where("user_id <> 'sentinel'")
    # An event dated a year ahead is a session of its own in the batch result.
    want = session_window(spark, sf).where("session_start < timestamp'2026-06-01'")
    assert_same(spark_rows(got), spark_rows(want))


YEAR_MS = 365 * 86_400_000


def _arriving(spark, folder, files):
    """A stream of made-up actions ``(seq, action, ts_ms)`` of one user and item, each file arriving a day after the one before."""
    for day, rows in enumerate(files):
        at = 1_772_500_000_000 + day * 86_400_000
        shaped = [(seq, seq, "ann", action, "sku-1", None, None, None, at + ts, dt.datetime.fromtimestamp(at / 1000 + 60, dt.timezone.utc), None)
                  for seq, action, ts in rows]
        spark.createDataFrame(shaped, ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_clock_a_year_ahead_closes_no_window(spark, tmp_path):
    files = [[(1, "view", YEAR_MS), (2, "view", 0)], [(3, "view", 0), (4, "view", 500)], [(5, "view", 0)]]
    stream = _arriving(spark, str(tmp_path / "src"), files)
    sev.top_items_at_window_end(stream, str(tmp_path / "top"), str(tmp_path / "ck1")).awaitTermination()
    assert sorted(r.views for r in spark.read.parquet(str(tmp_path / "top")).collect()) == [1, 1, 2, 2]
    _run(sev.sessions_stream(stream, ["user_id"]), str(tmp_path / "sessions"), str(tmp_path / "ck2"))
    assert sorted(r.events for r in spark.read.parquet(str(tmp_path / "sessions")).collect()) == [1, 2]


def test_a_clock_a_year_ahead_costs_no_later_pair(spark, tmp_path):
    files = [[(1, "order", YEAR_MS), (2, "pay", YEAR_MS)], [(3, "order", 0)], [(4, "pay", -80_000_000)], [(5, "order", 0)]]
    stream = _arriving(spark, str(tmp_path / "src"), files)
    _run(sev.join_within(stream.where("action = 'order'"), stream.where("action = 'pay'")), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert {(r.order_seq, r.pay_seq) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(1, 2), (3, 4)}


def test_a_copy_in_a_later_file_is_not_published_again(spark, tmp_path):
    from tidewater.plans.loads import read_committed
    from tidewater.streaming.jobs import publish_payments

    _arriving(spark, str(tmp_path / "src"), [[(1, "pay", YEAR_MS), (2, "pay", 0)], [(2, "pay", -86_400_000), (3, "pay", 0)]])
    target = str(tmp_path / "target")
    publish_payments(spark, str(tmp_path / "src"), target, str(tmp_path / "ck"), max_files=1).awaitTermination()
    ids = [int(d.split("=")[1]) for d in os.listdir(f"{target}/data") if d.startswith("batch_id=")]
    assert sorted(r.seq for r in read_committed(spark, target, ids).collect()) == [1, 2, 3]
