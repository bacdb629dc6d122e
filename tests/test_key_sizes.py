"""Keys that fit a task stay whole; the others are cut into buckets."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.patterns import first_later
from tidewater.operators.scan import by_key_size, key_sizes, neighbours, prefix_scan, running_count
from tidewater.plans import joins, patterns

ACTIONS = "event_id long, seq long, user_id string, action string, amount decimal(12,2), ts_ms long"


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("busy", [0, 900])
def test_small_and_large_keys_are_scanned_alike(spark, monkeypatch, busy):
    monkeypatch.setattr(scan, "TASK_ROWS", 5000)
    users = [None if i % 50 == 0 else f"u{i % 200}" for i in range(1600)] + ["busy"] * busy
    rows = [(user, i * 37 % 1009, i) for i, user in enumerate(users)]
    df = spark.createDataFrame(rows + rows[::9], "user string, at long, seq long")
    sizes = key_sizes(df, ["user"], "at")
    assert len(sizes.large) == (1 if busy else 0)

    def job(staged, order):
        out = neighbours(prefix_scan(staged, order, {"n": running_count()}), order, [], before=2, after=1)
        return first_later(out, ["user"], "at", "seq", F.col("seq") % 3 == 0, [], order=order).select(
            "user", "seq", "n", F.col("_prev.seq").alias("before"), F.col("_next.seq").alias("after"), F.col("_later.tie").alias("later"))

    found = by_key_size(df, sizes, ["at", "seq"], job, dedupe=True)
    expected = []
    for user in {*users}:
        line = [seq for u, _, seq in sorted((r for r in rows if r[0] == user), key=lambda r: r[1:]) if u == user]
        for i, seq in enumerate(line):
            expected.append((user, seq, i + 1, line[max(0, i - 2):i], line[i + 1:i + 2], next((s for s in line[i + 1:] if s % 3 == 0), None)))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == sorted(expected, key=lambda r: r[1])
    pieces = by_key_size(df, sizes, ["at", "seq"], lambda staged, order: staged.select("user", (F.lit(0) if order.whole else order.bucket).alias("piece")))
    count = {r.user: r.pieces for r in pieces.groupBy("user").agg(F.countDistinct("piece").alias("pieces")).collect()}
    assert all(n > 10 if user == "busy" else n == 1 for user, n in count.items())


def test_no_rows_have_no_large_keys(spark):
    df = spark.createDataFrame([], "user string, at long")
    sizes = key_sizes(df, ["user"], "at")
    assert sizes.large == () and by_key_size(df, sizes, ["at"], lambda staged, _: staged).count() == 0


@pytest.fixture
def few_actions_a_user(spark, tmp_path) -> str:
    """Made-up actions of 100 users, and a profile of each."""
    actions = [(i, i, f"u{i % 100}", ("cart", "pay", "order", "view")[i // 100], Decimal(1), i * 100) for i in range(400)]
    spark.createDataFrame(actions, ACTIONS).write.parquet(f"{tmp_path}/actions.parquet")
    profiles = [(f"u{i}", datetime(1970, 1, 1) - timedelta(days=1), "north") for i in range(100)]
    spark.createDataFrame(profiles, "user_id string, snapshot_ts timestamp, region string").write.parquet(f"{tmp_path}/profile_snapshots.parquet")
    return str(tmp_path)


def test_negation_patterns_shuffle_small_users_once(spark, few_actions_a_user):
    found = patterns.negation_patterns(spark, few_actions_a_user)
    assert _shuffles(found) == 1
    assert {r.pattern: r["count"] for r in found.groupBy("pattern").count().collect()} == {"not_followed_by": 100, "not_next": 100}


def test_sessions_of_small_users_are_grouped_where_they_are_numbered(spark, few_actions_a_user):
    found = joins.sessionized_engagement(spark, few_actions_a_user)
    assert _shuffles(found) == 3  # by event, by user, and with the profiles
    assert {(r.events, r.views, r.pays, r.paid_amount, r.region) for r in found.collect()} == {(4, 1, 1, Decimal(1), "north")}
