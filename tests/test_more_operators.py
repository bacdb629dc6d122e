"""Topic reads from positions, per-window functions, and the split table function."""

import pandas as pd
from pyspark.sql import functions as F


def test_window_apply_and_cogroup(spark):
    from tidewater.operators.joins import window_cogroup
    from tidewater.operators.windows import window_apply

    # Made-up rows: two users, times in milliseconds.
    left = spark.createDataFrame([("u", 1000), ("u", 1500), ("u", 12_000), ("v", 3000)], "user_id string, ts_ms long")
    right = spark.createDataFrame([("u", 1200), ("v", 15_000)], "user_id string, ts_ms long")

    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"user_id": [pdf.user_id.iloc[0]], "window_start": [pdf.window_start.iloc[0]],
                             "n": [len(pdf)]})

    got = window_apply(left, ["user_id"], F.timestamp_millis("ts_ms"), "10 seconds", count_rows,
                       "user_id string, window_start timestamp, n long")
    assert sorted((r.user_id, r.n) for r in got.collect()) == [("u", 1), ("u", 2), ("v", 1)]

    def pairs(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        key = lp.user_id.iloc[0] if len(lp) else rp.user_id.iloc[0]
        return pd.DataFrame({"user_id": [key], "left": [len(lp)], "right": [len(rp)]})

    lw = left.withColumn("w", F.window(F.timestamp_millis("ts_ms"), "10 seconds").start)
    rw = right.withColumn("w", F.window(F.timestamp_millis("ts_ms"), "10 seconds").start)
    got = window_cogroup(lw, rw, ["user_id"], "w", pairs, "user_id string, left long, right long")
    assert sorted(tuple(r) for r in got.collect()) == [("u", 1, 0), ("u", 2, 1), ("v", 0, 1), ("v", 1, 0)]


def test_split_rows_table_function(spark):
    from tidewater.functions.udtf import register_split_rows

    register_split_rows(spark)
    # Made-up roster lines, including trailing separators and an empty line.
    spark.createDataFrame([(1, "a|b||"), (2, ""), (3, "|x"), (4, "|||")], "id int, line string") \
        .createOrReplaceTempView("roster_lines")
    got = spark.sql("SELECT id, pos, token FROM roster_lines, LATERAL split_rows(line, '|') ORDER BY id, pos").collect()
    assert [tuple(r) for r in got] == [(1, 1, "a"), (1, 2, "b"), (2, 1, ""), (3, 1, ""), (3, 2, "x")]
