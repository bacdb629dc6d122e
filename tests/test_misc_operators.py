"""Smaller operators: change shapes, SQL over views, redistribution, window
bounds, generated rows and CSV tables."""

import os

from pyspark.sql import functions as F


def test_sql_over_views_and_redistribute(spark):
    from tidewater.operators.sql import redistribute, sql_over_views

    a = spark.range(10).withColumn("k", F.col("id") % 3)
    out = sql_over_views(spark, "SELECT k, count(*) AS n FROM a_view GROUP BY k", a_view=a)
    assert sorted(tuple(r) for r in out.collect()) == [(0, 4), (1, 3), (2, 3)]
    by_id = redistribute(a, "by_id", 3, ["k"])
    parts = by_id.select("k", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(r.k == r.p for r in parts)
    assert redistribute(a, "coalesce", 1).rdd.getNumPartitions() == 1


def test_window_bounds(spark):
    from tidewater.functions.columns import window_bounds

    df = spark.createDataFrame([(1_700_000_003_000,)], "ms long").select(
        F.window(F.timestamp_millis("ms"), "5 seconds").alias("w"))
    r = df.select(*window_bounds(F.col("w"))).first()
    assert (r.window_end - r.row_time).total_seconds() == 0.001


def test_generate_rows_bounds(spark):
    from tidewater.sources.generated import generate_rows

    df = generate_rows(spark, 1000, {"k": (1, 5)}, {"s": 12})
    stats = df.agg(F.min("k"), F.max("k"), F.min(F.length("s")), F.max(F.length("s")), F.countDistinct("id")).first()
    assert tuple(stats) == (1, 5, 12, 12, 1000)


def test_read_csv_table(spark, tmp_path):
    from tidewater.sources.text import read_csv_table

    path = tmp_path / "t.csv"
    # Made-up rows, one with a non-numeric field.
    path.write_text("a,1\nb,x\n", encoding="utf-8")
    rows = [tuple(r) for r in read_csv_table(spark, str(path), "name string, n int").collect()]
    assert rows == [("a", 1), ("b", None)]
    assert os.path.exists(path)


def test_observed_metrics_pass_rows_through(spark, folder):
    from tidewater.plans.stateful import observe_metrics
    from tidewater.sources.tables import read_table

    df = read_table(spark, folder, "actions")
    assert observe_metrics(df).count() == df.count()


def test_upsert_log_deletes_are_null_values(spark):
    import json

    from tidewater.sinks.topics import to_messages, to_upsert_log

    # Made-up totals: one live key and one deleted key (all values null).
    df = spark.createDataFrame([("u1", 2, 10.5), ("u2", None, None)], "user_id string, n int, total double")
    got = {json.loads(r.key)["user_id"]: r.value for r in to_upsert_log(df, ["user_id"], ["n", "total"]).collect()}
    assert json.loads(got["u1"]) == {"n": 2, "total": 10.5} and got["u2"] is None
    msgs = to_messages(df, "t", F.col("user_id"), F.col("total"), keep=["n"])
    assert [r.partition for r in msgs.collect()] == [None, None]
