"""Per-user activity summary over two event streams (the warehouse job).

Logins and payments are unioned into one stream tagged by kind and grouped once
per user and event-time window, instead of joining two aggregates: one shuffle,
partial aggregation on the map side (a hot account is combined before it is
shuffled), and the same plan runs in append mode on a stream with a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinels used for "no event of this kind in the window" by the warehouse
# tables this job feeds: first time 9999-12-31, last time 1000-01-01.
NO_FIRST_TIME = "9999-12-31 00:00:00"
NO_LAST_TIME = "1000-01-01 00:00:00"


def tag_events(logins: DataFrame, payments: DataFrame) -> DataFrame:
    """Union ``(user_id, ts, amount)`` logins and payments with a ``kind`` tag."""
    left = logins.select("user_id", "ts", F.lit(None).cast("double").alias("amount"),
                         F.lit("login").alias("kind"))
    right = payments.select("user_id", "ts", F.col("amount").cast("double").alias("amount"),
                            F.lit("recharge").alias("kind"))
    return left.unionByName(right)


def _first_last(kind: str, sentinels: bool) -> list[Column]:
    hit = F.col("kind") == kind
    first = F.min(F.when(hit, F.col("ts")))
    last = F.max(F.when(hit, F.col("ts")))
    if sentinels:
        first = F.coalesce(first, F.to_timestamp(F.lit(NO_FIRST_TIME)))
        last = F.coalesce(last, F.to_timestamp(F.lit(NO_LAST_TIME)))
    return [first, last]


def activity_summary(events: DataFrame, size: str = "5 seconds", sentinels: bool = True) -> DataFrame:
    """Per user and tumbling event-time window: counts, first/last times, amount.

    ``events`` has ``user_id, ts (timestamp), amount, kind`` as made by
    :func:`tag_events`.  Windows are half-open and epoch-aligned.  With
    ``sentinels`` a kind without events gets first = 9999-12-31 and
    last = 1000-01-01; otherwise null.
    """
    first_login, last_login = _first_last("login", sentinels)
    first_pay, last_pay = _first_last("recharge", sentinels)
    is_pay = F.col("kind") == "recharge"
    grouped = events.groupBy("user_id", F.window("ts", size).alias("w")).agg(
        F.count_if(F.col("kind") == "login").alias("logins"),
        first_login.alias("first_login"),
        last_login.alias("last_login"),
        F.count_if(is_pay).alias("recharges"),
        first_pay.alias("first_recharge"),
        last_pay.alias("last_recharge"),
        F.coalesce(F.sum(F.when(is_pay, F.coalesce("amount", F.lit(0.0)))), F.lit(0.0)).alias("recharge_amount"),
    )
    return grouped.select(
        "user_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "logins", "first_login", "last_login",
        "recharges", "first_recharge", "last_recharge", "recharge_amount",
    )


def enrich(facts: DataFrame, dim: DataFrame, on: str, columns: list[str]) -> DataFrame:
    """Left join of facts to a dimension's ``columns`` on one key column.

    The join strategy is left to Spark: with adaptive execution a dimension
    whose measured size is under the broadcast threshold is broadcast at run
    time, and a larger one is joined by shuffle instead.
    """
    return facts.join(dim.select(on, *columns), on, "left")
