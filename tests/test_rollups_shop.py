"""Summaries that add up, reach of items, and balanced files."""

import glob
import math
from collections import defaultdict

from pyspark.sql import functions as F

from tests.oracle import check, duck_rows
from tidewater.operators.reach import steps_from
from tidewater.plans import rollups, shop


def test_percentiles_lie_within_one_percent_in_rank(spark, folder):
    sql = """SELECT g, date_trunc(g, arrival_ts)::VARCHAR, list(apm) FROM (SELECT DISTINCT seq, apm, arrival_ts FROM actions WHERE action = 'heartbeat' AND apm IS NOT NULL)
             CROSS JOIN (VALUES ('hour'), ('day')) v(g) GROUP BY 1, 2"""
    want = {(g, start[:13]): apm for g, start, apm in duck_rows(folder, sql)}
    got = rollups.reading_percentile_rollup(spark, folder).withColumn("period_start", F.col("period_start").cast("string")).collect()
    assert {(r.grain, r.period_start[:13]) for r in got} == set(want)
    for r in got:
        apm = want[r.grain, r.period_start[:13]]
        assert (r.readings, r.min_apm, r.max_apm) == (len(apm), min(apm), max(apm))
        for p, value in ((0.5, r.p50_apm), (0.95, r.p95_apm)):
            assert sum(v < value for v in apm) / len(apm) <= p + 0.01 and sum(v <= value for v in apm) / len(apm) >= p - 0.01


def test_a_large_sketch_stays_within_its_error(spark):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000).cast("int").alias("apm"), F.timestamp_seconds(F.col("id") % 3600).alias("arrival_ts"))
    path = f"{rollups.shared_dir(spark, 'test')}/minutes"
    rollups.write_reading_minutes(rows, path)
    r = rollups.reading_percentiles(spark.read.parquet(path), "hour").first()
    assert abs(r.p50_apm / 200_000 - 0.5) < 0.01 and abs(r.p95_apm / 200_000 - 0.95) < 0.01


def test_audiences(spark, folder):
    assert check(rollups.audience_overlap(spark, folder), folder, rollups.AUDIENCE_OVERLAP_SQL) > 0
    swapped = {r.action: tuple(r)[:0:-1] for r in rollups.audience_overlap(spark, folder, *rollups.WEEKS[::-1]).collect()}
    assert swapped == {r.action: tuple(r)[1:] for r in rollups.audience_overlap(spark, folder).collect()}


def test_item_reach(spark, folder):
    assert check(shop.item_reach(spark, folder), folder, shop.ITEM_REACH_SQL) > 0


def test_reach_over_long_chains(spark):
    rows = [(f"n{i:03}", f"t{j}") for i in range(9) for j in (i, i + 1)] + [("far", "x"), ("farther", "x"), ("n000", "t0"), (None, "x"), ("n000", None)]
    got = steps_from(spark.createDataFrame(rows, "node string, team string"), spark.createDataFrame([("n000",)], "node string"))
    assert dict(map(tuple, got.collect())) == {f"n{i:03}": i for i in range(9)}


def test_balanced_files(spark, folder, tmp_path):
    rows, users = duck_rows(folder, "SELECT count(DISTINCT seq), count(DISTINCT user_id) FROM actions")[0]
    got = shop.balanced_event_files(spark, folder).collect()
    assert sum(r.rows for r in got) == rows and {r.file for r in got} == set(range(32))
    assert max(r.rows for r in got) <= math.ceil(1.1 * rows / 32) and sum(r.users for r in got) <= users + 32


def test_balanced_files_with_a_busy_and_a_null_key(spark, tmp_path):
    rows = [("busy", i) for i in range(500)] + [(f"k{i % 90}" if i % 90 else None, 1000 + i) for i in range(900)]
    shop.write_balanced(spark.createDataFrame(rows + rows[:50], "k string, seq long"), "k", "seq", str(tmp_path / "out"), 7)
    files, found = glob.glob(str(tmp_path / "out/file=*/part-*")), defaultdict(list)
    assert len(files) == 7
    for r in spark.read.parquet(str(tmp_path / "out")).collect():
        found[r.file].append((r.k, r.seq))
    assert sorted(map(str, sum(found.values(), []))) == sorted(map(str, rows))
    assert {len(v) for v in found.values()} == {200} and sum(len({k for k, _ in v}) for v in found.values()) <= 91 + 7
