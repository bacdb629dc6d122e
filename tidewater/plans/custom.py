"""Jobs built on user functions: an accumulator, a mapped function with
setup, concurrent lookups, keyed processing with timers, and greedy loops."""

from __future__ import annotations

import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.process import KeyedProcessor, keyed_process
from tidewater.operators.scan import neighbours, ordering
from tidewater.operators.udf import custom_aggregate, enrich_async, map_with_setup, sum_count_mean
from tidewater.sources.tables import actions

ONCE = "(SELECT DISTINCT * FROM actions)"


def custom_aggregate_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, count and mean of non-null money amounts through a user accumulator."""
    df = actions(spark, folder, cols=["seq", "user_id", "amount"]) \
        .select("user_id", F.col("amount").cast("double").alias("amount"))
    return custom_aggregate(df, ["user_id"], sum_count_mean(), "user_id string, amounts long, mean_amount double")


CUSTOM_AGGREGATE_SQL = f"""
SELECT user_id, count(amount) AS amounts, avg(amount::DOUBLE) AS mean_amount FROM {ONCE} GROUP BY user_id
"""

VERSION = r'"ver":\s*"(\d+)\.'


def _client_setup():
    return re.compile(VERSION)


def _client_rows(pattern, pdf: pd.DataFrame) -> pd.DataFrame:
    major = [None if p is None else (int(m.group(1)) if (m := pattern.search(p)) else None) for p in pdf["props"]]
    channel = [None if c is None else c.strip().lower() for c in pdf["channel"]]
    return pd.DataFrame({"seq": pdf["seq"], "channel": channel, "client_major": major}).astype(object)


def map_with_setup_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, the normalised client channel and the client's major version,
    parsed by a pattern compiled once per task."""
    df = actions(spark, folder, cols=["seq", "channel", "props"])
    return map_with_setup(df, _client_setup, _client_rows, "seq bigint, channel string, client_major int")


MAP_WITH_SETUP_SQL = f"""
SELECT seq, lower(trim(channel)) AS channel,
       TRY_CAST(nullif(regexp_extract(props, '"ver":\\s*"(\\d+)\\.', 1), '') AS INT) AS client_major
FROM {ONCE}
"""


def item_category(item_id: str | None) -> int | None:
    """Stand-in lookup of an item's category (a stable hash of its code)."""
    if item_id is None:
        return None
    return zlib.crc32(item_id.encode("utf-8")) % 50


def async_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Item events with their category looked up concurrently (100 in flight, 60 s timeout)."""
    df = actions(spark, folder, cols=["seq", "item_id"]).where(F.col("item_id").isNotNull())
    return enrich_async(df, item_category, "item_id", "seq bigint, item_id string, result int",
                        capacity=100, timeout_s=60.0, ordered=True) \
        .withColumnRenamed("result", "category")


class IdleAndErrors(KeyedProcessor):
    """Per user: a timer ``idle_ms`` after the latest event reports the user idle;
    error events go to a side output."""

    idle_ms = 60_000

    def process(self, row, ctx):
        prev = ctx.state.get("timer")
        if prev is not None:
            ctx.delete_timer(prev)
        at = int(row.ts_ms) + self.idle_ms
        ctx.register_timer(at)
        ctx.state["timer"], ctx.state["last_seq"] = at, int(row.seq)
        if row.action == "error":
            ctx.emit("error", ctx.key[0], int(row.ts_ms), int(row.seq))

    def on_timer(self, at, ctx):
        ctx.emit("idle", ctx.key[0], at, ctx.state["last_seq"])


def keyed_process_idle(spark: SparkSession, folder: str) -> DataFrame:
    """Per user in event-time order: idle reports from a re-armed timer, and
    error events as a tagged side output."""
    df = actions(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    return keyed_process(df, ["user_id"], ["ts_ms", "seq"], IdleAndErrors,
                         "tag string, user_id string, at_ms bigint, seq bigint")


def greedy_loops(spark: SparkSession, folder: str, greedy: bool = True) -> DataFrame:
    """Two or three browse events (view or cart) directly followed by one or two
    checkout events (cart or order), per user in event-time order.

    A cart fits both loops.  With ``greedy`` the first loop keeps every row it
    can (up to three), so fewer, longer matches are reported; without it every
    admissible split is a match.
    """
    df = actions(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    staged = df.withColumn("_a", F.col("action").isin("view", "cart")) \
        .withColumn("_b", F.col("action").isin("cart", "order"))
    o = ordering(staged, ["user_id"], ["ts_ms", "seq"])
    win = neighbours(staged, o, ["_a", "_b"], after=4)
    rows = F.concat(F.array(F.struct(F.col("ts_ms"), F.col("seq"), F.col("_a"), F.col("_b"))), F.col("_next"))
    lead_run = F.aggregate(rows, F.struct(F.lit(0).alias("n"), F.lit(True).alias("on")),
                           lambda acc, r: F.struct(F.when(acc["on"] & r["_a"], acc["n"] + 1).otherwise(acc["n"]).alias("n"),
                                                   (acc["on"] & r["_a"]).alias("on")))["n"]
    k_max = F.least(lead_run, F.lit(3))
    a_lens = F.array(k_max) if greedy else F.sequence(F.lit(2), F.greatest(k_max, F.lit(2)))
    staged2 = win.where(F.col("_a") & (k_max >= 2)).withColumn("_rows", rows) \
        .withColumn("_alen", F.explode(a_lens)).where(F.col("_alen") <= k_max) \
        .withColumn("_blen", F.explode(F.array(F.lit(1), F.lit(2))))
    b_ok = F.forall(F.sequence(F.col("_alen") + 1, F.col("_alen") + F.col("_blen")),
                    lambda p: F.coalesce(F.element_at(F.col("_rows"), p)["_b"], F.lit(False)))
    matched = staged2.where((F.size("_rows") >= F.col("_alen") + F.col("_blen")) & b_ok)
    return matched.select(
        "user_id", F.col("seq").alias("first_seq"),
        F.element_at("_rows", F.col("_alen"))["seq"].alias("loop_end_seq"),
        F.element_at("_rows", F.col("_alen") + F.col("_blen"))["seq"].alias("last_seq"),
        F.col("_alen").cast("int").alias("browse_rows"), F.col("_blen").cast("int").alias("checkout_rows"))
