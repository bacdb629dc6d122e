"""Property tests: operators against plain Python on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.operators.scan import Ordering, bucket_of, neighbours, prefix_scan, running_max, running_sum

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

change = st.tuples(st.sampled_from(["READ", "CREATE", "UPDATE", "DELETE"]),
                   st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 4)),
                   st.text("ab", max_size=2))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["h", "h", "h", "x", None]), st.integers(0, 50), st.integers(-5, 5)),
                min_size=1, max_size=60),
       st.lists(st.integers(0, 50), max_size=6))
def test_scans_match_sequential_replay(spark, rows, points):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, seq long, v long")
    order = Ordering(("k",), ("t", "seq"), bucket_of(F.col("t"), sorted(set(points))))
    out = neighbours(prefix_scan(df, order, {"s": running_sum("v"), "m": running_max("v")}), order, ["v"],
                     before=2, after=1)
    got = {r.seq: (r.s, r.m, [p.v for p in r._prev], [n.v for n in r._next]) for r in out.collect()}
    want = {}
    by_key = {}
    for k, t, i, v in sorted(data, key=lambda r: (str(r[0]), r[1], r[2])):
        by_key.setdefault(k, []).append((i, v))
    for seqs in by_key.values():
        total, best = 0, None
        for pos, (i, v) in enumerate(seqs):
            total += v
            best = v if best is None else max(best, v)
            want[i] = (total, best, [x for _, x in seqs[max(0, pos - 2):pos]], [x for _, x in seqs[pos + 1:pos + 2]])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "q"]), st.integers(0, 9)), min_size=1, max_size=80),
       st.integers(1, 12))
def test_chunked_batches_match_fold(spark, rows, buckets):
    from tidewater.operators.batching import count_or_timeout_batches

    # Arrival times grow along seq; the gaps decide timeouts (wait of 5 units).
    data, t = [], 0
    for i, (k, gap) in enumerate(rows):
        t += gap
        data.append((k, i, t))
    want, state = [], {}
    for k, seq, at in data:
        cur, first = state.get(k, ([], None))
        if cur and at >= first + 5:
            want.append((k, cur[0], len(cur), tuple(cur), "timeout"))
            cur = []
        if not cur:
            first = at
        cur = cur + [seq]
        if len(cur) == 3:
            want.append((k, cur[0], 3, tuple(cur), "count"))
            cur = []
        state[k] = (cur, first)
    want += [(k, c[0], len(c), tuple(c), "timeout") for k, (c, _) in state.items() if c]
    df = spark.createDataFrame(data, "user_id string, seq long, at long")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(1, buckets // 4)))
    try:
        got = count_or_timeout_batches(df, "user_id", 3, 5)
        rows_got = sorted((r.user_id, r.first_seq, r.rows, tuple(r.seqs), r.closed_by) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert rows_got == sorted(want)
