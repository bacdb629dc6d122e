import pytest

from tests.oracle import assert_same, check, duck_rows, spark_rows
from tidewater.plans import stateful

CASES = [
    (stateful.live_entries, stateful.LIVE_ENTRIES_SQL),
    (stateful.keyed_timers, stateful.KEYED_TIMERS_SQL),
    (stateful.dedupe_redelivered_actions, stateful.DEDUPE_REDELIVERED_ACTIONS_SQL),
    (stateful.stream_metrics, stateful.STREAM_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def _rows(folder, where):
    return duck_rows(folder, f"""SELECT user_id, seq, epoch_us(arrival_ts), apm
        FROM (SELECT DISTINCT * FROM actions) WHERE {where} ORDER BY user_id, seq""")


def test_count_or_timeout_replay(spark, folder):
    want, cur, user, deadline = [], [], None, None
    for u, seq, at, _ in _rows(folder, "true") + [(None, None, None, None)]:
        if u != user:
            if cur:
                want.append((user, cur[0], len(cur), tuple(cur), "timeout"))
            cur, user, deadline = [], u, None
        if u is None:
            break
        if cur and at >= deadline:
            want.append((user, cur[0], len(cur), tuple(cur), "timeout"))
            cur = []
        if not cur:
            deadline = at + 5_000_000
        cur.append(seq)
        if len(cur) == 3:
            want.append((user, cur[0], 3, tuple(cur), "count"))
            cur = []
    assert_same(spark_rows(stateful.count_or_timeout(spark, folder)), want)


def test_rising_alert_replay(spark, folder):
    import datetime as dt

    want = []
    state = {}
    for u, seq, at, apm in _rows(folder, "action = 'heartbeat' AND apm IS NOT NULL"):
        prev, deadline, start = state.get(u, (None, None, None))
        if deadline is not None and deadline <= at:
            want.append((u, start, deadline))
            deadline, start = None, None
        if prev is None or apm > prev:
            if deadline is None:
                deadline, start = at + 5_000_000, seq
        elif apm < prev:
            deadline, start = None, None
        state[u] = (apm, deadline, start)
    want += [(u, s, d) for u, (_, d, s) in state.items() if d is not None]
    iso = lambda us: (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).isoformat()
    assert_same(spark_rows(stateful.rising_alert(spark, folder)), [(u, s, iso(d)) for u, s, d in want])
