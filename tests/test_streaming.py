"""Streaming forms compared with their batch jobs, across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tidewater.plans import loads, text, warehouse
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs
from tidewater.streaming import warehouse as stream_wh


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order; return their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(spark, src, dest):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dest)


def test_warehouse_stream_restart_equals_batch(spark, sf, tmp_path):
    recs = read_table(spark, sf, "log_records").where(F.col("topic").isin("user_login", "user_recharge"))
    t = F.coalesce(F.get_json_object("value", "$.login_ms"), F.get_json_object("value", "$.paid_ms")).try_cast("long")
    parts = _files(recs.withColumn("_t", F.coalesce(t, F.lit(0))), "_t", 4, str(tmp_path / "staged"))
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    profiles = os.path.join(sf, "profile_snapshots.parquet")
    for p in parts[:2]:
        _move_in(spark, p, src)
    stream_wh.start(spark, src, profiles, out, ckpt, max_files=1).awaitTermination()
    for p in parts[2:]:
        _move_in(spark, p, src)
    stream_wh.start(spark, src, profiles, out, ckpt, max_files=1).awaitTermination()
    want = warehouse.dw_activity_summary(spark, sf)
    assert_same(spark_rows(stream_wh.current(spark, out, "enriched").select(*want.columns)), spark_rows(want))


def test_keyed_counts_resume(spark, sf, tmp_path):
    acts = read_table(spark, sf, "actions")
    parts = _files(acts, "seq", 3, str(tmp_path / "staged"))
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, p in enumerate(parts):
        _move_in(spark, p, src)
        jobs.keyed_counts(spark, src, out, ckpt).awaitTermination()
    got = jobs.current_counts(spark, out)
    assert_same(spark_rows(got.select("user_id", "action", "events")),
                spark_rows(loads.resumable_keyed_counts(spark, sf)))


def test_landed_files_stream(spark, sf, tmp_path):
    lines = read_table(spark, sf, "text_lines").where(F.col("file_name").startswith("landing/scores/")).collect()
    landing = tmp_path / "landing"
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        path = landing / name.replace("/", "__")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(line for _, line in sorted(rows)), encoding="utf-8")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.ingest_landed_files(spark, str(landing), out, ckpt, text.SCORE_FIELDS, max_files=2).awaitTermination()
    jobs.ingest_landed_files(spark, str(landing), out, ckpt, text.SCORE_FIELDS).awaitTermination()
    got = spark.read.parquet(f"{out}/rows").drop("batch_id").withColumn(
        "file_name", F.regexp_replace(F.element_at(F.split("file_name", "/"), -1), "__", "/"))
    assert_same(spark_rows(got), spark_rows(text.landed_file_ingest(spark, sf)))


def test_rules_and_exactly_once_streams(spark, sf, tmp_path):
    from tidewater.plans import columns

    acts = read_table(spark, sf, "actions")
    parts = _files(acts, "seq", 2, str(tmp_path / "staged"))
    src = str(tmp_path / "src")
    for p in parts:
        _move_in(spark, p, src)
    out = str(tmp_path / "labels")
    jobs.label_readings(spark, src, os.path.join(sf, "rule_versions.parquet"), "apm_level", out,
                        str(tmp_path / "ck1"), max_files=1).awaitTermination()
    got = spark.read.parquet(out).drop("batch_id").dropDuplicates(["seq"])
    assert_same(spark_rows(got), spark_rows(columns.dynamic_rule_labels(spark, sf)))
    target = str(tmp_path / "pub")
    for _ in range(2):
        jobs.publish_payments(spark, src, target, str(tmp_path / "ck2"), max_files=1).awaitTermination()
    ids = [int(d.split("=")[1]) for d in os.listdir(f"{target}/data") if d.startswith("batch_id=")]
    pub = loads.read_committed(spark, target, ids).drop("batch_id")
    want = read_table(spark, sf, "actions").where("action = 'pay'").dropDuplicates(["seq"]) \
        .select("event_id", "seq", "user_id", "item_id", "amount", "ts_ms")
    got_rows = spark_rows(pub)
    assert len(got_rows) == len(set(r[1] for r in got_rows))
    assert set(got_rows) == set(spark_rows(want))


def test_stream_fold_matches_batch_closes(spark, sf, tmp_path):
    from tidewater.plans.stateful import CountOrTimeout, count_or_timeout
    from tidewater.streaming.state import stream_fold

    acts = read_table(spark, sf, "actions")
    parts = _files(acts, "seq", 3, str(tmp_path / "staged"))
    src = str(tmp_path / "src")
    for p in parts:
        _move_in(spark, p, src)
    stream = jobs.read_actions(spark, src, max_files=1).withWatermark("arrival_ts", "2 days") \
        .dropDuplicatesWithinWatermark(["seq"]) \
        .select("user_id", "seq", F.unix_micros("arrival_ts").alias("at_us"))
    out = stream_fold(stream, ["user_id"], ["seq"], CountOrTimeout,
                      "user_id string, first_seq bigint, rows int, seqs array<bigint>, closed_by string")
    (out.writeStream.format("parquet").option("path", str(tmp_path / "out"))
     .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination())
    got = spark_rows(spark.read.parquet(str(tmp_path / "out")))
    batch = spark_rows(count_or_timeout(spark, sf))
    # The stream has no end of input, so only the batch's final open batches are missing from it.
    last = {}
    for r in batch:
        if r[0] not in last or r[1] > last[r[0]][1]:
            last[r[0]] = r
    assert set(got) <= set(batch)
    assert set(batch) - set(got) <= {r for r in batch if r[4] == "timeout" and last[r[0]] == r}


def test_retract_stream_matches_batch(spark, sf, tmp_path):
    from tidewater.plans.events import retract_log
    from tidewater.streaming.state import retract_stream

    acts = read_table(spark, sf, "actions")
    parts = _files(acts, "seq", 3, str(tmp_path / "staged"))
    src = str(tmp_path / "src")
    for p in parts:
        _move_in(spark, p, src)
    rech = jobs.read_actions(spark, src, max_files=1).where("action = 'recharge'") \
        .withWatermark("arrival_ts", "2 days").dropDuplicatesWithinWatermark(["seq"])
    (retract_stream(rech).writeStream.format("parquet").option("path", str(tmp_path / "out"))
     .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(str(tmp_path / "out"))
    assert_same(spark_rows(got), spark_rows(retract_log(spark, sf)))


def test_live_entries_stream_matches_batch(spark, sf, tmp_path):
    from tidewater.plans.stateful import LiveEntries, live_entries
    from tidewater.streaming.state import stream_fold

    acts = read_table(spark, sf, "actions")
    parts = _files(acts, "seq", 3, str(tmp_path / "staged"))
    src = str(tmp_path / "src")
    for p in parts:
        _move_in(spark, p, src)
    rows = jobs.read_actions(spark, src, max_files=1).where("item_id IS NOT NULL") \
        .withWatermark("arrival_ts", "2 days").dropDuplicatesWithinWatermark(["seq"]) \
        .select("user_id", "seq", "item_id", F.unix_micros("arrival_ts").alias("at_us"))
    out = stream_fold(rows, ["user_id"], ["seq"], LiveEntries, "seq bigint, user_id string, live_items array<string>")
    (out.writeStream.format("parquet").option("path", str(tmp_path / "out"))
     .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination())
    assert_same(spark_rows(spark.read.parquet(str(tmp_path / "out"))), spark_rows(live_entries(spark, sf)))
