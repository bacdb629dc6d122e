"""The real-time warehouse job: login and recharge topics to an activity table.

Login and recharge messages are parsed with declared JSON schemas, summarised
per user and 5-second event-time window, and enriched with the user's newest
profile.  The streaming form of the same job is in
:mod:`tidewater.streaming.warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.activity import activity_summary, enrich, tag_events
from tidewater.sources.messages import extract_fields
from tidewater.sources.tables import log_records, newest_snapshot, read_table

LOGIN_FIELDS = {"user_id": "string", "login_ms": "bigint"}
RECHARGE_FIELDS = {"user_id": "string", "kind": "int", "amount": "double", "paid_ms": "bigint"}


def parse_logins(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``user_login`` records to ``(user_id, login_ms, ts)`` and the record columns in ``keep``; incomplete values skipped."""
    rows = extract_fields(records.select("value", *keep), LOGIN_FIELDS).drop("value")
    rows = rows.where(F.col("user_id").isNotNull() & F.col("login_ms").isNotNull())
    return rows.withColumn("ts", F.timestamp_millis("login_ms"))


def parse_recharges(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``user_recharge`` records to ``(user_id, kind, amount, paid_ms, ts)`` and the record columns in ``keep``."""
    rows = extract_fields(records.select("value", *keep), RECHARGE_FIELDS).drop("value")
    rows = rows.where(F.col("user_id").isNotNull() & F.col("paid_ms").isNotNull())
    return rows.withColumn("ts", F.timestamp_millis("paid_ms"))


def summary_from_records(records: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Activity summary from a frame of login and recharge log records."""
    logins = parse_logins(records.where(F.col("topic") == "user_login"))
    recharges = parse_recharges(records.where(F.col("topic") == "user_recharge"))
    return activity_summary(tag_events(logins, recharges), size=size, sentinels=True)


def enrich_with_profiles(summary: DataFrame, newest_profiles: DataFrame) -> DataFrame:
    return enrich(summary, newest_profiles, "user_id", ["gender", "region"])


def dw_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 5 s window: login and recharge counts, first and last times,
    recharge total, and gender and region from the newest profile snapshot."""
    records = log_records(spark, folder).where(F.col("topic").isin("user_login", "user_recharge"))
    summary = summary_from_records(records)
    profiles = newest_snapshot(read_table(spark, folder, "profile_snapshots"))
    return enrich_with_profiles(summary, profiles)


DW_ACTIVITY_SUMMARY_SQL = """
WITH parsed AS (
  SELECT topic,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.user_id') END AS user_id,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.login_ms') AS BIGINT) END AS login_ms,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.paid_ms') AS BIGINT) END AS paid_ms,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) END AS amount
  FROM log_records
  WHERE topic IN ('user_login', 'user_recharge') AND value IS NOT NULL
), ev AS (
  SELECT user_id, 'login' AS kind, login_ms AS ms, NULL::DOUBLE AS amount
  FROM parsed WHERE topic = 'user_login' AND user_id IS NOT NULL AND login_ms IS NOT NULL
  UNION ALL
  SELECT user_id, 'recharge', paid_ms, amount
  FROM parsed WHERE topic = 'user_recharge' AND user_id IS NOT NULL AND paid_ms IS NOT NULL
), w AS (
  SELECT *, ms - (((ms % 5000) + 5000) % 5000) AS ws FROM ev
), agg AS (
  SELECT user_id, ws,
         count(*) FILTER (WHERE kind = 'login') AS logins,
         coalesce(min(epoch_ms(ms)) FILTER (WHERE kind = 'login'), TIMESTAMP '9999-12-31 00:00:00') AS first_login,
         coalesce(max(epoch_ms(ms)) FILTER (WHERE kind = 'login'), TIMESTAMP '1000-01-01 00:00:00') AS last_login,
         count(*) FILTER (WHERE kind = 'recharge') AS recharges,
         coalesce(min(epoch_ms(ms)) FILTER (WHERE kind = 'recharge'), TIMESTAMP '9999-12-31 00:00:00') AS first_recharge,
         coalesce(max(epoch_ms(ms)) FILTER (WHERE kind = 'recharge'), TIMESTAMP '1000-01-01 00:00:00') AS last_recharge,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'recharge'), 0)::DOUBLE AS recharge_amount
  FROM w GROUP BY user_id, ws
), dim AS (
  SELECT user_id, gender, region FROM profile_snapshots
  WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM profile_snapshots)
)
SELECT agg.user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       logins, first_login, last_login, recharges, first_recharge, last_recharge, recharge_amount,
       dim.gender, dim.region
FROM agg LEFT JOIN dim ON agg.user_id = dim.user_id
"""
