"""Row-wise jobs: string and time columns, routing, rule tables and iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import first_token, local_text, millis_to_second_ts, millis_to_ts
from tidewater.operators.rules import apply_rule_table, label_by_versioned_rule, route
from tidewater.session import shared_dir
from tidewater.sinks.export import write_routes
from tidewater.sources.tables import actions, actions_of, read_table

ONCE = "(SELECT DISTINCT * FROM actions)"


def string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Upper, lower, trimmed, length, first token, prefix and contains tests of profile names."""
    p = read_table(spark, folder, "profile_snapshots")
    name = F.col("user_name")
    trimmed = F.trim(name)
    token = first_token(trimmed)
    return p.select(
        "user_id", "snapshot_ts",
        F.upper(name).alias("upper"), F.lower(name).alias("lower"), trimmed.alias("trimmed"),
        F.length(name).alias("name_len"), token.alias("first_token"),
        trimmed.startswith("Z").alias("starts_z"), F.lower(name).contains("ka").alias("has_ka"),
        F.concat_ws(":", F.col("user_id"), F.upper(token)).alias("tag"),
    )


STRING_COLUMNS_SQL = """
SELECT user_id, snapshot_ts, upper(user_name) AS upper, lower(user_name) AS lower, trim(user_name, ' ') AS trimmed,
       length(user_name)::INT AS name_len, split_part(trim(user_name, ' '), ' ', 1) AS first_token,
       starts_with(trim(user_name, ' '), 'Z') AS starts_z, contains(lower(user_name), 'ka') AS has_ka,
       user_id || ':' || upper(split_part(trim(user_name, ' '), ' ', 1)) AS tag
FROM profile_snapshots
"""


def time_columns(spark: SparkSession, folder: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Event-time conversions: ms and second timestamps, zoned day and hour, ms back, arrival lag."""
    df = actions(spark, folder, cols=["seq", "ts_ms", "arrival_ts"])
    ts = millis_to_ts(F.col("ts_ms"))
    return df.select(
        "seq", ts.alias("event_ts"), millis_to_second_ts(F.col("ts_ms")).alias("event_ts_sec"),
        local_text(ts, tz, "yyyy-MM-dd").alias("local_day"), local_text(ts, tz, "yyyy-MM-dd HH").alias("local_hour"),
        F.unix_millis(ts).alias("back_ms"), (F.unix_millis("arrival_ts") - F.col("ts_ms")).alias("lag_ms"),
    )


TIME_COLUMNS_SQL = f"""
SELECT seq, make_timestamp(ts_ms * 1000) AS event_ts, make_timestamp((ts_ms // 1000) * 1000000) AS event_ts_sec,
       strftime(timezone('Asia/Shanghai', make_timestamptz(ts_ms * 1000)), '%Y-%m-%d') AS local_day,
       strftime(timezone('Asia/Shanghai', make_timestamptz(ts_ms * 1000)), '%Y-%m-%d %H') AS local_hour,
       ts_ms AS back_ms, epoch_us(arrival_ts) // 1000 - ts_ms AS lag_ms
FROM {ONCE}
"""


def split_stream_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Money events written to a table for each route of amounts, le_100, gt_100 or no_amount, and read back."""
    df = actions_of(spark, folder, "order", "pay", "recharge", cols=["seq", "action", "amount"])
    amount = F.col("amount")
    path = shared_dir(spark, "routes")
    write_routes(route(df, [("no_amount", amount.isNull()), ("le_100", amount <= 100)], "gt_100"), path)
    return spark.read.schema("seq long, action string, amount decimal(12,2), route string").parquet(path)


SPLIT_STREAM_ROUTES_SQL = f"""
SELECT seq, action, amount, CASE WHEN amount IS NULL THEN 'no_amount' WHEN amount <= 100 THEN 'le_100'
                                 ELSE 'gt_100' END AS route
FROM {ONCE} WHERE action IN ('order', 'pay', 'recharge')
"""

# Tiered discount rule on an order amount, first matching rule wins:
# at least 300 gives 100 off, at least 200 gives 50, at least 100 gives 20, below 100 gives 0.
DISCOUNT_RULES = [
    ("tier_300", "amount >= 300", "100"),
    ("tier_200", "amount >= 200", "50"),
    ("tier_100", "amount >= 100", "20"),
    ("tier_0", "amount < 100", "0"),
]


def rule_tier_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Order amounts with the tiered discount and the amount after it."""
    df = actions_of(spark, folder, "order", cols=["seq", "amount"])
    out = apply_rule_table(df, DISCOUNT_RULES, "discount", "decimal(12,2)")
    return out.select("seq", "amount", "discount",
                      (F.col("amount") - F.col("discount")).cast("decimal(13,2)").alias("final_amount"))


RULE_TIER_DISCOUNT_SQL = f"""
WITH d AS (SELECT seq, amount, CAST(CASE WHEN amount >= 300 THEN 100 WHEN amount >= 200 THEN 50
                                         WHEN amount >= 100 THEN 20 WHEN amount < 100 THEN 0 END AS DECIMAL(12,2)) AS discount
           FROM {ONCE} WHERE action = 'order')
SELECT seq, amount, discount, CAST(amount - discount AS DECIMAL(13,2)) AS final_amount FROM d
"""


def dynamic_rule_labels(spark: SparkSession, folder: str, rule_name: str = "apm_level") -> DataFrame:
    """Each heartbeat labelled by the threshold rule most recently received before it arrived."""
    beats = actions_of(spark, folder, "heartbeat", cols=["seq", "apm", "arrival_ts"])
    rules = read_table(spark, folder, "rule_versions").where(F.col("rule_name") == rule_name)
    labelled = label_by_versioned_rule(beats, rules, F.col("apm"), F.unix_millis("arrival_ts"))
    return labelled.select("seq", "apm", "version", "label")


DYNAMIC_RULE_LABELS_SQL = f"""
WITH b AS (SELECT seq, apm, epoch_us(arrival_ts) // 1000 AS t FROM {ONCE} WHERE action = 'heartbeat'),
r AS (SELECT * FROM rule_versions WHERE rule_name = 'apm_level'),
m AS (SELECT b.*, (SELECT arg_max({{'v': version, 'th': threshold, 'a': above_label, 'b': below_label}},
                                  (received_ms, version)) FROM r WHERE r.received_ms <= b.t) AS rule FROM b)
SELECT seq, apm, rule.v AS version,
       CASE WHEN apm IS NULL OR rule IS NULL THEN NULL WHEN apm > rule.th THEN rule.a ELSE rule.b END AS label
FROM m
"""


def iterate_until(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """Each reading, then each incremented value while it stays below ``limit``."""
    beats = actions_of(spark, folder, "heartbeat", cols=["seq", "apm"]).where(F.col("apm").isNotNull()) \
        .select("seq", F.col("apm").alias("value"))
    values = F.when(F.col("value") < limit, F.sequence("value", F.lit(limit - 1))).otherwise(F.array("value"))
    return beats.select("seq", F.posexplode(values).alias("step", "value"))


ITERATE_UNTIL_SQL = f"""
WITH RECURSIVE it(seq, step, value) AS (
  SELECT seq, 0, apm FROM {ONCE} WHERE action = 'heartbeat' AND apm IS NOT NULL
  UNION ALL
  SELECT seq, step + 1, value + 1 FROM it WHERE value + 1 < 25
)
SELECT seq, step::INT AS step, value::INT AS value FROM it
"""
