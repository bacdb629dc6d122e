import pytest

from tests.oracle import assert_same, check, duck_rows, spark_rows
from tidewater.plans import lateness

CASES = [
    (lateness.watermark_replay, lateness.WATERMARK_REPLAY_SQL),
    (lateness.window_with_lateness, lateness.WINDOW_WITH_LATENESS_SQL),
    (lateness.window_top_items, lateness.WINDOW_TOP_ITEMS_SQL),
    (lateness.window_top_items_late, lateness.WINDOW_TOP_ITEMS_LATE_SQL),
    (lateness.trailing_sum, lateness.TRAILING_SUM_SQL),
    (lateness.order_pay_outcomes, lateness.ORDER_PAY_TIMEOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def replay_pairs(folder):
    rows = duck_rows(folder, f"""SELECT seq, user_id, action, ts_ms FROM {lateness.VALID}
                                 WHERE action IN ('view', 'click') ORDER BY seq""")
    seen = None
    pending = {}
    out = []

    def emit(user, side, seq, outcome):
        out.append((user, seq if side == "view" else None, seq if side == "click" else None, outcome))

    for seq, user, action, ts in rows:
        seen = ts if seen is None else max(seen, ts)
        for (u, side), p in list(pending.items()):
            if p[1] + 2000 <= seen:
                emit(u, side, p[0], "left_only" if side == "view" else "right_only")
                del pending[(u, side)]
        other = "click" if action == "view" else "view"
        if (user, other) in pending:
            o = pending.pop((user, other))[0]
            out.append((user, o, seq, "paired") if other == "view" else (user, seq, o, "paired"))
        else:
            if (user, action) in pending:
                emit(user, action, pending[(user, action)][0], "replaced")
            pending[(user, action)] = (seq, ts)
    for (u, side), p in pending.items():
        emit(u, side, p[0], "left_only" if side == "view" else "right_only")
    return out


def test_pair_with_timeout_replay(spark, folder):
    assert_same(spark_rows(lateness.pair_with_timeout(spark, folder)), replay_pairs(folder))


def test_lateness_edges_golden():
    # Size 10 s, delay 1 s, lateness 20 s, one key: a row at 3000 ms is accepted
    # until the greatest time seen reaches 31000 ms, and a revision from 11000 ms.
    end, delay, late = 10_000, 1_000, 20_000
    decide = lambda seen: ("dropped" if seen >= end + delay + late else
                           "revision" if seen >= end + delay else "on_time")
    assert [decide(s) for s in (10_999, 11_000, 30_999, 31_000)] == ["on_time", "revision", "revision", "dropped"]


def test_late_emissions_end_at_final_ranking(spark, folder):
    from pyspark.sql import functions as F

    em = lateness.window_top_items_late_emissions(spark, folder)
    last = em.groupBy("window_start").agg(F.max("emission").alias("emission"))
    final = em.join(last, ["window_start", "emission"]).select("window_start", "rank", "item_id", "views")
    want = lateness.window_top_items_late(spark, folder).select("window_start", "rank", "item_id", "views")
    assert_same(spark_rows(final), spark_rows(want))
    dup = em.groupBy("window_start", "emission", "item_id").count().where("count > 1").count()
    assert dup == 0


def _folder_of(spark, tmp_path, rows):
    """A folder with an actions table made up for the test: (seq, action, apm, amount, ts_ms) of one user."""
    import datetime as dt

    at = dt.datetime(2026, 3, 3)
    full = [(s, s, "u", a, None, m, p, "web", None, t, at) for s, a, p, m, t in rows]
    spark.createDataFrame(full, "event_id long, seq long, user_id string, action string, item_id string, amount decimal(12,2), apm int, channel string,"
                                " props string, ts_ms long, arrival_ts timestamp").write.parquet(f"{tmp_path}/actions.parquet")
    return str(tmp_path)


def test_trailing_sum_keeps_readings_that_never_expire(spark, tmp_path):
    base = 1_772_500_000_000
    folder = _folder_of(spark, tmp_path, [(i, "heartbeat", v, None, base + 300 * i) for i, v in enumerate((10, 20, 30))])
    assert sorted(r.trailing_apm for r in lateness.trailing_sum(spark, folder).collect()) == [10, 30, 60]


def test_on_time_result_counts_refunds(spark, tmp_path):
    from decimal import Decimal

    base = 1_772_500_000_000
    folder = _folder_of(spark, tmp_path, [(i, "recharge", None, Decimal(v), base + i) for i, v in enumerate((10, -4))])
    assert [(r.emission, r.total) for r in lateness.window_with_lateness_emissions(spark, folder).collect()] == [("on_time", Decimal(6))]
