"""Small hand-checked traces: lateness edges and order-independence of the scans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.operators.lateness import classify_lateness, max_seen
from tidewater.operators.scan import Ordering, bucket_of, neighbours, prefix_scan, running_sum

# Made-up readings of (event ms, value) in arrival order.  Windows of 60 s, 5 s delay, 30 s lateness:
# the window at 0 fires once 65,000 has been seen and closes once 95,000 has.
READINGS = [(12_000, 7), (64_999, 1), (40_000, 5), (65_000, 2), (59_999, 11), (94_999, 3), (5_000, 13), (95_000, 4), (30_000, 100)]


def test_lateness_edges(spark):
    df = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(READINGS)], "seq long, ts_ms long, v long")
    tagged = classify_lateness(max_seen(df), 60_000, 5_000, 30_000)
    rows = {r.seq: r for r in tagged.collect()}
    assert [s for s, r in rows.items() if r.dropped] == [8]
    assert [s for s, r in rows.items() if r.revision and not r.dropped] == [4, 6]
    totals = tagged.where(~F.col("dropped")).groupBy("window_start_ms").agg(F.sum("v").alias("total"))
    assert sorted(tuple(r) for r in totals.collect()) == [(0, 36), (60_000, 10)]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 130, 4096])
def test_bucket_counts_the_cut_points_up_to_a_value(spark, count):
    points = [i * 7 - 50 for i in range(count)]
    values = [-10**12, -51, -50, -49, 0, 6, 7, 13, 400, count * 7 - 58, count * 7 - 57, count * 7 - 56, 10**12]
    out = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long").select("v", bucket_of(F.col("v"), points).alias("b")).collect()
    assert all(r.b == (count if r.v is None else sum(p <= r.v for p in points)) for r in out)


def test_scans_do_not_depend_on_buckets(spark):
    # One hot key with most rows, a few small keys, and ties on the first order column.
    rows = [("hot", i // 3, i, i % 7) for i in range(600)] + [(f"k{j}", j, 1000 + j, j) for j in range(20)]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v long")
    plain = df.withColumn("want", F.sum("v").over(Window.partitionBy("k").orderBy("t", "seq")
                                                   .rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "seq")))
    want = {r.seq: (r.want, r.prev) for r in plain.collect()}
    for points in ([], [50], [10, 11, 12, 100, 150, 151], list(range(0, 200, 3))):
        order = Ordering(("k",), ("t", "seq"), bucket_of(F.col("t"), points))
        got = prefix_scan(df, order, {"s": running_sum("v")})
        got = neighbours(got, order, ["v"], before=1)
        res = {r.seq: (r.s, r._prev[0].v if r._prev else None) for r in got.collect()}
        assert res == want, points


def test_null_keys_keep_their_carry(spark):
    # A null key spans several buckets; its running sum must not restart at each.
    rows = [(None, i, i, 1) for i in range(40)] + [("a", i, 100 + i, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v long")
    order = Ordering(("k",), ("t", "seq"), bucket_of(F.col("t"), [5, 10, 20, 30]))
    got = {r.seq: r.s for r in prefix_scan(df, order, {"s": running_sum("v")}).collect()}
    assert got[39] == 40 and got[109] == 20
    prev = {r.seq: (r._prev[0].seq if r._prev else None) for r in neighbours(df, order, [], before=1).collect()}
    assert prev[10] == 9 and prev[0] is None and prev[100] is None
