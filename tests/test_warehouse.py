from pyspark.sql import functions as F

from tests.oracle import check
from tidewater.plans import warehouse


def test_activity_summary_matches_oracle(spark, folder):
    df = warehouse.dw_activity_summary(spark, folder)
    assert df.columns == [
        "user_id", "window_start", "window_end", "logins", "first_login", "last_login",
        "recharges", "first_recharge", "last_recharge", "recharge_amount", "gender", "region",
    ]
    assert check(df, folder, warehouse.DW_ACTIVITY_SUMMARY_SQL) > 0


def test_activity_summary_of_a_few_rows(spark):
    # Made-up users: ann logs in twice and pays in one window, ben only pays, and cas comes back two windows later.
    base = 1_772_500_000_000
    logins = [("ann", 2_100), ("ann", 4_999), ("cas", 5_000), ("cas", 17_400)]
    pays = [("ann", 12.5, 3_000), ("ben", 40.0, 9_999), ("ben", 2.0, 6_000), ("cas", 7.25, 15_000)]
    login_df = spark.createDataFrame([(u, base + ms) for u, ms in logins], "user_id string, login_ms long") \
        .withColumn("ts", F.timestamp_millis("login_ms"))
    pay_df = spark.createDataFrame([(u, a, base + ms) for u, a, ms in pays], "user_id string, amount double, paid_ms long") \
        .withColumn("ts", F.timestamp_millis("paid_ms"))
    from tidewater.operators.activity import activity_summary, tag_events

    out = activity_summary(tag_events(login_df, pay_df)).collect()
    got = sorted((r.user_id, round(r.window_end.timestamp() * 1000) - base, r.logins, r.recharges, r.recharge_amount) for r in out)
    assert got == [("ann", 5_000, 2, 1, 12.5), ("ben", 10_000, 0, 2, 42.0), ("cas", 10_000, 1, 0, 0.0), ("cas", 20_000, 1, 1, 7.25)]
