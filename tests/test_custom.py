import pytest

from tests.oracle import assert_same, check, duck_rows, spark_rows
from tidewater.plans import custom, windows

CASES = [
    (custom.custom_aggregate_amounts, custom.CUSTOM_AGGREGATE_SQL),
    (custom.map_with_setup_clients, custom.MAP_WITH_SETUP_SQL),
    (windows.over_rows_window, windows.OVER_ROWS_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_async_enrichment_keeps_every_row(spark, folder):
    got = spark_rows(custom.async_enrichment(spark, folder))
    rows = duck_rows(folder, "SELECT DISTINCT seq, item_id FROM actions WHERE item_id IS NOT NULL")
    assert_same(got, [(s, i, custom.item_category(i)) for s, i in rows])


def test_async_timeout_gives_null(spark):
    import time

    from tidewater.operators.udf import enrich_async

    def slow(v):
        if v == "slow":
            time.sleep(3)
        return len(v)

    df = spark.createDataFrame([(1, "ab"), (2, "slow"), (3, "abc")], "seq long, k string").coalesce(1)
    got = sorted(tuple(r) for r in enrich_async(df, slow, "k", "seq long, k string, result int",
                                                 capacity=4, timeout_s=1.0).collect())
    assert got == [(1, "ab", 2), (2, "slow", None), (3, "abc", 3)]


def test_keyed_process_replay(spark, folder):
    rows = duck_rows(folder, "SELECT user_id, seq, ts_ms, action FROM (SELECT DISTINCT * FROM actions) "
                             "ORDER BY user_id, ts_ms, seq")
    want, by_user = [], {}
    for u, seq, ts, action in rows:
        by_user.setdefault(u, []).append((seq, ts, action))
    for u, evs in by_user.items():
        timer, last = None, None
        for seq, ts, action in evs:
            if timer is not None and timer <= ts:
                want.append(("idle", u, timer, last))
                timer = None
            timer, last = ts + 60_000, seq
            if action == "error":
                want.append(("error", u, ts, seq))
        want.append(("idle", u, timer, last))
    assert_same(spark_rows(custom.keyed_process_idle(spark, folder)), want)


def test_greedy_loops_of_one_visit(spark):
    from unittest import mock

    # Made-up visit: after a login, three browsing events, one order and a logout, a second apart.
    acts = ["login", "cart", "view", "cart", "order", "logout"]
    df = spark.createDataFrame([("visitor", i, 5000 + 1000 * i, a) for i, a in enumerate(acts)],
                               "user_id string, seq long, ts_ms long, action string")
    with mock.patch.object(custom, "actions", lambda s, f, cols=None: df):
        greedy = custom.greedy_loops(spark, "unused", greedy=True).collect()
    assert all(r.last_seq == 4 for r in greedy if r.first_seq == 2) and (2, 4) in {(r.first_seq, r.last_seq) for r in greedy}


def test_slow_calls_do_not_cost_the_others_their_results(spark):
    import time

    from tidewater.operators.udf import enrich_async

    def lookup(v):
        time.sleep(5 if v == 7 else 0.05)
        return v * 2

    df = spark.createDataFrame([(i,) for i in range(80)], "seq long").coalesce(1)
    got = {r.seq: r.result for r in enrich_async(df, lookup, "seq", "seq long, result long", capacity=4, timeout_s=0.5).collect()}
    assert got == {i: None if i == 7 else 2 * i for i in range(80)}


def test_batches_of_twenty_hold_each_row_once(spark):
    from tidewater.operators.batching import count_or_timeout_batches

    df = spark.createDataFrame([("u", i, i) for i in range(410)], "user_id string, seq long, at long")
    got = sorted((list(r.seqs) for r in count_or_timeout_batches(df, size=20).collect()))
    assert got == [list(range(i, min(i + 20, 410))) for i in range(0, 410, 20)]


def test_accumulators_of_many_keys_are_passed_on_in_parts(spark):
    from tidewater.operators.udf import Accumulator, custom_aggregate

    total = Accumulator(lambda: 0, lambda a, r: a + r.v, lambda a, b: a + b, lambda a: (a,))
    df = spark.createDataFrame([(i % 50, i) for i in range(1000)], "k long, v long").coalesce(1)
    got = {r.k: r.total for r in custom_aggregate(df, ["k"], total, "k long, total long", held_keys=7).collect()}
    assert got == {k: sum(range(k, 1000, 50)) for k in range(50)}
