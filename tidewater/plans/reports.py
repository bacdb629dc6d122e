"""Reports over the parsed message streams: daily recharge totals by kind, hourly
order totals by event-time partition, and retention and value of new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.activity import tag_events
from tidewater.plans.loads import parse_order_log
from tidewater.plans.warehouse import parse_logins, parse_recharges
from tidewater.sources.tables import log_records


def recharge_kind_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of payment and recharge kind: recharges, distinct payers and amount."""
    pays = parse_recharges(log_records(spark, folder, topic="user_recharge"))
    return pays.groupBy(F.to_date("ts").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("recharges"), F.countDistinct("user_id").alias("payers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))


RECHARGE_KIND_DAILY_SQL = """
WITH p AS (
  SELECT CASE WHEN json_valid(value) THEN json_extract_string(value, '$.user_id') END AS user_id,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.kind') AS INT) END AS kind,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.paid_ms') AS BIGINT) END AS paid_ms
  FROM log_records WHERE topic = 'user_recharge' AND value IS NOT NULL)
SELECT CAST(epoch_ms(paid_ms) AS DATE) AS day, kind, count(*) AS recharges, count(DISTINCT user_id) AS payers,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM p WHERE user_id IS NOT NULL AND paid_ms IS NOT NULL GROUP BY 1, 2
"""


def order_log_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-time hour partition of the order log: orders, distinct users and amount."""
    rows, _ = parse_order_log(log_records(spark, folder, topic="order_log"))
    return rows.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("user_id").alias("users"),
        F.sum("order_amount").alias("amount"))


ORDER_LOG_HOURLY_TOTALS_SQL = r"""
WITH r AS (SELECT value FROM log_records WHERE topic = 'order_log'),
j AS (SELECT CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END THEN value END AS v FROM r),
p AS (SELECT v, json_extract_string(v, '$.log_ts') AS t FROM j WHERE v IS NOT NULL),
o AS (SELECT json_extract_string(v, '$.user_id') AS user_id,
             TRY_CAST(json_extract_string(v, '$.order_amount') AS DOUBLE) AS amt, t
      FROM p WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
        AND TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)
SELECT substr(t, 1, 10) AS dt, substr(t, 12, 2) AS hr, count(*) AS orders, count(DISTINCT user_id) AS users,
       sum(amt) AS amount
FROM o GROUP BY 1, 2
"""


def login_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of first login and later day: users back, users paying and the amount paid.

    Events are reduced to one row per user and day first, so the windows see at most
    one row for each day of a user, and then for each day of a cohort.
    """
    events = tag_events(parse_logins(log_records(spark, folder, topic="user_login")),
                        parse_recharges(log_records(spark, folder, topic="user_recharge")))
    days = events.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.max(F.col("kind") == "login").alias("active"), F.max(F.col("kind") == "recharge").alias("paying"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    first = F.min(F.when(F.col("active"), F.col("day"))).over(Window.partitionBy("user_id"))
    cohorts = days.withColumn("cohort_day", first).where("day >= cohort_day").groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_n")).agg(
        F.count_if("active").alias("active_users"), F.count_if("paying").alias("payers"), F.sum("amount").alias("recharge_amount"))
    # Every user of a cohort logs in on its first day.
    users = F.max(F.when(F.col("day_n") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return cohorts.withColumn("cohort_users", users).select(
        "cohort_day", "day_n", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        "payers", "recharge_amount")


LOGIN_RETENTION_SQL = """
WITH v AS (SELECT topic, CASE WHEN json_valid(value) THEN value END AS j FROM log_records WHERE topic IN ('user_login', 'user_recharge')),
e AS (SELECT topic, json_extract_string(j, '$.user_id') AS user_id, TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) AS amount,
             CAST(epoch_ms(TRY_CAST(json_extract_string(j, CASE topic WHEN 'user_login' THEN '$.login_ms' ELSE '$.paid_ms' END) AS BIGINT)) AS DATE) AS day
      FROM v WHERE j IS NOT NULL),
ok AS (SELECT * FROM e WHERE user_id IS NOT NULL AND day IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM ok WHERE topic = 'user_login' GROUP BY 1),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT c.cohort_day, (day - c.cohort_day)::INT AS day_n, any_value(cohort_users) AS cohort_users,
       count(DISTINCT ok.user_id) FILTER (topic = 'user_login') AS active_users,
       count(DISTINCT ok.user_id) FILTER (topic = 'user_login') / any_value(cohort_users) AS retention,
       count(DISTINCT ok.user_id) FILTER (topic = 'user_recharge') AS payers,
       coalesce(sum(amount) FILTER (topic = 'user_recharge'), 0) AS recharge_amount
FROM ok JOIN c USING (user_id) JOIN n USING (cohort_day) WHERE day >= c.cohort_day GROUP BY 1, 2
"""
