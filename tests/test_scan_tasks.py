"""Ordered scans of inputs that are large for one task."""

import re
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.patterns import first_later, run_numbers
from tidewater.operators.windows import count_windows, session_numbers


def test_what_crosses_buckets_is_dealt_out_like_the_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 200)
    # Many users with few rows each, so that nearly every row is alone in its bucket.
    df = spark.range(4000).selectExpr("concat('u', id % 500) AS user", "id * 37 % 4000 AS at")
    staged, order = scan.prepare(df, ["user"], ["at"])
    for scanned in (scan.prefix_scan(staged, order, {"n": scan.running_count()}), scan.neighbours(staged, order, [], before=1)):
        plan = scanned._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(_scan_k0" in plan
        by_key = [line for line in plan.splitlines() if "hashpartitioning(_scan_k0" in line and "_scan_bucket" not in line]
        assert by_key and all(", 20)" in line for line in by_key)


def test_no_task_gets_much_more_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 200)
    # Every third row is of one busy key, and some rows have none.
    rows = [(None if i % 7 == 0 else "busy" if i % 3 == 0 else f"u{i % 40}", i * 37 % 4000) for i in range(4000)]
    df = spark.createDataFrame(rows + rows[:50], "user string, at long")
    staged, order = scan.prepare(df, ["user"], ["at"], dedupe=True)
    numbered = scan.prefix_scan(staged, order, {"n": scan.running_count()})
    assert staged.rdd.getNumPartitions() == 21
    assert max(r["count"] for r in staged.groupBy(F.spark_partition_id()).count().collect()) < 3 * 200

    expected, seen = set(), {}
    for user, at in sorted(rows, key=lambda r: r[1]):
        seen[user] = seen.get(user, 0) + 1
        expected.add((user, at, seen[user]))
    found = [tuple(r) for r in numbered.select("user", "at", "n").collect()]
    assert len(found) == 4000 and set(found) == expected


def test_rows_and_summaries_share_one_shuffle(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("\0", 5)], "user string, at long")
    staged, order = scan.prepare(df, ["user"], ["at"])
    found = scan.neighbours(staged, order, [], before=1).select("user", "at", F.size("_prev"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [("a", 1, 0), ("a", 2, 1), (None, 3, 0), (None, 4, 1), ("\0", 5, 0)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def _few_rows_a_user(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 200)
    return spark.range(4000).selectExpr("concat('u', id % 500) AS user", "id * 37 % 4000 AS at", "id AS seq")


def test_the_search_for_later_rows_is_dealt_out_by_rows(spark, monkeypatch):
    found = first_later(_few_rows_a_user(spark, monkeypatch), ["user"], "at", "seq", F.col("seq") % 2 == 0, [])
    assert found.rdd.getNumPartitions() == 20


def test_sessions_are_gathered_by_as_many_tasks_as_share_the_rows(spark, monkeypatch):
    found = session_numbers(_few_rows_a_user(spark, monkeypatch), ["user"], "at", "seq", 3)
    assert found.rdd.getNumPartitions() == 20
    assert found.groupBy("user", "session_no").count().rdd.getNumPartitions() == 20


def test_count_windows_are_gathered_by_as_many_tasks_as_share_the_rows(spark, monkeypatch):
    found = count_windows(_few_rows_a_user(spark, monkeypatch), ["user"], ["at"], 2).groupBy("user", "window_no").count()
    assert found.rdd.getNumPartitions() == 20
    assert {r["count"] for r in found.collect()} == {2}


def test_runs_are_joined_by_as_many_tasks_as_share_the_rows(spark, monkeypatch):
    runs = run_numbers(_few_rows_a_user(spark, monkeypatch), ["user"], ["at"], F.col("seq") % 3 > 0).where("_member")
    pairs = runs.join(runs.select("user", "_run", F.col("_pos").alias("later")), ["user", "_run"])
    assert pairs.rdd.getNumPartitions() == 20


@pytest.mark.parametrize("count", [1, 64, 65, 399, 863])
def test_buckets_are_found_by_code_that_is_small_enough_to_be_compiled(spark, capsys, count):
    points = [10**17 + i * i for i in range(count)]
    values = [None, -5, 10**18, *(p + d for p in points for d in (-1, 0, 1))]
    found = spark.createDataFrame([(v,) for v in values], "v long").select(scan.bucket_of(F.col("v"), points).alias("b"))
    assert [r.b for r in found.collect()] == [count if v is None else bisect_right(points, v) for v in values]
    found.explain("codegen")
    sizes = [int(s) for s in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000
