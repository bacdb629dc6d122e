import pytest

from tests.oracle import check
from tidewater.plans import windows

CASES = [
    (windows.hop_window, windows.HOP_WINDOW_SQL),
    (windows.session_window, windows.SESSION_WINDOW_SQL),
    (windows.window_reduce, windows.WINDOW_REDUCE_SQL),
    (windows.window_average, windows.WINDOW_AVERAGE_SQL),
    (windows.window_collect, windows.WINDOW_COLLECT_SQL),
    (windows.arrival_time_window, windows.ARRIVAL_TIME_WINDOW_SQL),
    (windows.window_distinct, windows.WINDOW_DISTINCT_SQL),
    (windows.count_window, windows.COUNT_WINDOW_SQL),
    (windows.capped_time_window, windows.CAPPED_TIME_WINDOW_SQL),
    (windows.evicting_window, windows.EVICTING_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_sessions_split_hot_key_like_a_plain_window(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.windows import sessions

    # One busy key and two quiet ones; gaps of exactly 2 s merge, longer ones split.
    rows = [("hot", t, i) for i, t in enumerate([0, 500, 2500, 4500, 7000, 7000, 9001, 20000, 22000])]
    rows += [("a", 100, 100), ("a", 2101, 101), ("b", 5, 200)]
    df = spark.createDataFrame(rows, "user_id string, ts_ms long, seq long")
    got = sorted(tuple(r) for r in sessions(df, ["user_id"], "ts_ms", "seq", 2000,
                                            [F.count(F.lit(1)).alias("n")]).drop("session_no").collect())
    assert got == sorted([("hot", 0, 4500, 4), ("hot", 7000, 7000, 2), ("hot", 9001, 9001, 1),
                          ("hot", 20000, 22000, 2), ("a", 100, 100, 1), ("a", 2101, 2101, 1), ("b", 5, 5, 1)])
