"""Jobs over user behaviour events: aggregates, running values and rankings.

All jobs read ``actions``; a row delivered twice (same ``seq``) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import (
    distinct_rows,
    global_aggregate,
    group_aggregate,
    latest_per_key,
    running_values,
    salted_aggregate,
    top_n,
)
from tidewater.operators.scan import neighbours, prepare, running_count, running_max, running_min, running_sum
from tidewater.sources.tables import actions, actions_of, actions_rows, read_table

MONEY = "decimal(22,2)"
ONCE = "(SELECT DISTINCT * FROM actions)"


def running_keyed_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling per-user recharge total, one row per recharge in arrival order."""
    df = actions_rows(spark, folder, "recharge", cols=["seq", "user_id", "amount"])
    out = running_values(df, ["user_id"], ["seq"], {"running_total": running_sum("amount")}, dedupe=True)
    return out.select("seq", "user_id", "amount",
                      F.coalesce("running_total", F.lit(0)).cast(MONEY).alias("running_total"))


RUNNING_KEYED_SUM_SQL = f"""
SELECT seq, user_id, amount,
       CAST(coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(22,2)) AS running_total
FROM {ONCE} WHERE action = 'recharge'
"""


def group_aggregate_apm(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: heartbeat count, readings, min, max, sum and integer average of apm."""
    df = actions_of(spark, folder, "heartbeat", cols=["seq", "user_id", "apm"])
    out = group_aggregate(df, ["user_id"], [
        F.count(F.lit(1)).alias("heartbeats"),
        F.count("apm").alias("readings"),
        F.min("apm").alias("min_apm"),
        F.max("apm").alias("max_apm"),
        F.sum(F.col("apm").cast("long")).alias("sum_apm"),
    ])
    return out.withColumn("avg_apm", F.when(F.col("readings") > 0, F.expr("sum_apm div readings")))


GROUP_AGGREGATE_SQL = f"""
SELECT user_id, count(*) AS heartbeats, count(apm) AS readings, min(apm) AS min_apm, max(apm) AS max_apm,
       sum(apm)::BIGINT AS sum_apm,
       CASE WHEN count(apm) > 0 THEN CAST(trunc(sum(apm)::DOUBLE / count(apm)) AS BIGINT) END AS avg_apm
FROM {ONCE} WHERE action = 'heartbeat' GROUP BY user_id
"""


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Event count and paid amount over all events, without a key."""
    df = actions(spark, folder, cols=["seq", "action", "amount"])
    return global_aggregate(df, [
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.when(F.col("action") == "pay", F.col("amount"))), F.lit(0)).cast(MONEY).alias("paid_amount"),
    ])


GLOBAL_TOTALS_SQL = f"""
SELECT count(*) AS events,
       CAST(coalesce(sum(amount) FILTER (WHERE action = 'pay'), 0) AS DECIMAL(22,2)) AS paid_amount
FROM {ONCE}
"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, client channel) pairs, channels as exact text."""
    return distinct_rows(read_table(spark, folder, "actions"), ["user_id", "channel"])


DISTINCT_VALUES_SQL = "SELECT DISTINCT user_id, channel FROM actions"


def salted_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user event count and amount total, aggregated in two salted stages."""
    df = actions(spark, folder, cols=["seq", "user_id", "amount"])
    return salted_aggregate(
        df, ["user_id"],
        partials={"n": F.count(F.lit(1)), "s": F.sum("amount")},
        finals={"events": F.sum("n"), "amount_total": F.coalesce(F.sum("s"), F.lit(0)).cast(MONEY)},
        salt_of=F.col("seq"),
    )


SALTED_SUM_SQL = f"""
SELECT user_id, count(*) AS events, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount_total
FROM {ONCE} GROUP BY user_id
"""


def running_min_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the user's lowest reading so far and the earliest row holding it."""
    df = actions_rows(spark, folder, "heartbeat", cols=["seq", "user_id", "apm"]).where(F.col("apm").isNotNull())
    out = running_values(df, ["user_id"], ["seq"], {"_m": running_min(F.struct("apm", "seq"))}, dedupe=True)
    return out.select("seq", "user_id", "apm", F.col("_m.apm").alias("min_apm"), F.col("_m.seq").alias("min_seq"))


RUNNING_MIN_RECORD_SQL = f"""
WITH h AS (SELECT seq, user_id, apm FROM {ONCE} WHERE action = 'heartbeat' AND apm IS NOT NULL),
r AS (SELECT *, min(apm) OVER (PARTITION BY user_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_apm FROM h)
SELECT r.seq, r.user_id, r.apm, r.min_apm,
       (SELECT min(h2.seq) FROM h h2 WHERE h2.user_id = r.user_id AND h2.seq <= r.seq AND h2.apm = r.min_apm) AS min_seq
FROM r
"""


def running_max_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per recharge, the largest recharge so far over all users, earliest on ties."""
    df = actions_rows(spark, folder, "recharge", cols=["seq", "amount", "user_id"]).where(F.col("amount").isNotNull())
    best = F.struct(F.col("amount"), (-F.col("seq")).alias("neg_seq"), F.col("user_id"))
    out = running_values(df, [], ["seq"], {"_m": running_max(best)}, dedupe=True)
    return out.select("seq", "amount", F.col("_m.amount").alias("max_amount"),
                      (-F.col("_m.neg_seq")).alias("max_seq"), F.col("_m.user_id").alias("max_user_id"))


RUNNING_MAX_RECORD_SQL = f"""
WITH r AS (SELECT seq, amount, user_id FROM {ONCE} WHERE action = 'recharge' AND amount IS NOT NULL),
m AS (SELECT *, max(amount) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_amount FROM r)
SELECT m.seq, m.amount, m.max_amount,
       (SELECT min(r2.seq) FROM r r2 WHERE r2.seq <= m.seq AND r2.amount = m.max_amount) AS max_seq,
       (SELECT arg_min(r2.user_id, r2.seq) FROM r r2 WHERE r2.seq <= m.seq AND r2.amount = m.max_amount) AS max_user_id
FROM m
"""


def running_history(spark: SparkSession, folder: str, depth: int = 5) -> DataFrame:
    """Per recharge, the user's last ``depth`` recharges so far (amount, arrival time)."""
    df = actions_rows(spark, folder, "recharge", cols=["seq", "user_id", "amount", "arrival_ts"])
    staged, order = prepare(df, ["user_id"], ["seq"], dedupe=True)
    out = neighbours(staged, order, ["amount", "arrival_ts"], before=depth - 1)
    me = F.struct(F.col("seq"), F.col("amount"), F.col("arrival_ts"))
    hist = F.transform(F.concat("_prev", F.array(me)),
                       lambda r: F.struct(r["amount"].alias("amount"), r["arrival_ts"].alias("arrival_ts")))
    return out.select("seq", "user_id", hist.alias("history"))


RUNNING_HISTORY_SQL = f"""
WITH r AS (SELECT seq, user_id, amount, arrival_ts FROM {ONCE} WHERE action = 'recharge')
SELECT seq, user_id,
       list({{'amount': amount, 'arrival_ts': arrival_ts}}) OVER (PARTITION BY user_id ORDER BY seq
            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
FROM r
"""


def retract_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user recharge totals as a retract log: old result withdrawn, new added."""
    df = actions_rows(spark, folder, "recharge", cols=["seq", "user_id", "amount"])
    out = running_values(df, ["user_id"], ["seq"], {"n": running_count(), "s": running_sum("amount")}, dedupe=True)
    total = F.coalesce(F.col("s"), F.lit(0))
    prev_total = total - F.coalesce(F.col("amount"), F.lit(0))
    rows = F.array(
        F.struct(F.lit(False).alias("flag"), (F.col("n") - 1).alias("recharges"), prev_total.cast(MONEY).alias("t")),
        F.struct(F.lit(True).alias("flag"), F.col("n").alias("recharges"), total.cast(MONEY).alias("t")),
    )
    exploded = out.select("user_id", "seq", F.explode(rows).alias("r")).where(F.col("r.recharges") > 0)
    return exploded.select("user_id", "seq", F.col("r.flag").alias("flag"),
                           F.col("r.recharges").cast("long").alias("recharges"),
                           F.col("r.t").alias("total_amount"))


RETRACT_LOG_SQL = f"""
WITH r AS (SELECT seq, user_id, amount FROM {ONCE} WHERE action = 'recharge'),
t AS (SELECT *, count(*) OVER w AS n, coalesce(sum(amount) OVER w, 0) AS s FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, seq, false AS flag, n - 1 AS recharges, CAST(s - coalesce(amount, 0) AS DECIMAL(22,2)) AS total_amount
FROM t WHERE n > 1
UNION ALL
SELECT user_id, seq, true, n, CAST(s AS DECIMAL(22,2)) FROM t
"""


def latest_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The newest event of each user by event time, ties by greater seq."""
    df = read_table(spark, folder, "actions")
    return latest_per_key(df, ["user_id"], ["ts_ms", "seq"], ["user_id", "seq", "action", "item_id", "ts_ms"])


LATEST_PER_KEY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, seq DESC) AS rn FROM actions)
SELECT user_id, seq, action, item_id, ts_ms FROM r WHERE rn = 1
"""


def limit_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` events, unordered (the limit is the feature)."""
    return read_table(spark, folder, "actions").select("event_id", "seq", "user_id", "action", "ts_ms").limit(n)


def top_payers_per_day(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per UTC day, the ``n`` users with the highest paid amount, ranked."""
    pays = actions_of(spark, folder, "pay", cols=["seq", "user_id", "amount", "ts_ms"]).where(F.col("amount").isNotNull())
    daily = pays.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("day"), "user_id") \
        .agg(F.sum("amount").cast(MONEY).alias("paid"))
    ranked = top_n(daily, ["day"], [F.col("paid").desc(), F.col("user_id").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "user_id", "paid")


TOP_N_PER_GROUP_SQL = f"""
WITH d AS (SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, user_id, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
           FROM {ONCE} WHERE action = 'pay' AND amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY paid DESC, user_id) AS rank FROM d)
SELECT day, rank::INT AS rank, user_id, paid FROM r WHERE rank <= 3
"""


def late_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: events on time, late, very late, and with impossible clocks."""
    df = actions(spark, folder, cols=["seq", "ts_ms", "arrival_ts"])
    lag = F.unix_millis("arrival_ts") - F.col("ts_ms")
    staged = df.select(F.date_trunc("hour", "arrival_ts").alias("hour"), lag.alias("lag"))
    invalid = F.col("lag") < -86_400_000
    return staged.groupBy("hour").agg(
        F.count_if(~invalid & (F.col("lag") <= 60_000)).alias("on_time"),
        F.count_if((F.col("lag") > 60_000) & (F.col("lag") <= 3_600_000)).alias("late"),
        F.count_if(F.col("lag") > 3_600_000).alias("very_late"),
        F.count_if(invalid).alias("invalid"),
        F.max(F.when(~invalid, F.col("lag"))).alias("max_lag_ms"),
    )


LATE_DATA_AUDIT_SQL = f"""
WITH t AS (SELECT date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AS hour, epoch_us(arrival_ts) // 1000 - ts_ms AS lag FROM {ONCE})
SELECT hour,
       count(*) FILTER (WHERE lag >= -86400000 AND lag <= 60000) AS on_time,
       count(*) FILTER (WHERE lag > 60000 AND lag <= 3600000) AS late,
       count(*) FILTER (WHERE lag > 3600000) AS very_late,
       count(*) FILTER (WHERE lag < -86400000) AS invalid,
       max(lag) FILTER (WHERE lag >= -86400000) AS max_lag_ms
FROM t GROUP BY hour
"""


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Daily view-to-cart-to-order-to-pay funnel of users, each step at or after the last.

    Each step is the earliest event of its kind at or after the previous step's
    time, per (day, user): a join of that kind's events to the previous step's
    times, then a minimum.  Joins are on (day, user) with one row per key on the
    small side, which adaptive execution can split when one user is hot.
    """
    df = actions_of(spark, folder, "view", "cart", "order", "pay", cols=["seq", "user_id", "action", "ts_ms"]) \
        .select("user_id", "action", "ts_ms", F.to_date(F.timestamp_millis("ts_ms")).alias("day"))
    keys = ["day", "user_id"]
    reached = [df.where(F.col("action") == "view").groupBy(*keys).agg(F.min("ts_ms").alias("t"))]
    for kind in ("cart", "order", "pay"):
        prev = reached[-1].withColumnRenamed("t", "floor")
        nxt = df.where(F.col("action") == kind).join(prev, keys).where(F.col("ts_ms") >= F.col("floor"))
        reached.append(nxt.groupBy(*keys).agg(F.min("ts_ms").alias("t")))
    names = ["viewers", "carters", "orderers", "payers"]
    counts = [r.groupBy("day").agg(F.count(F.lit(1)).alias(n)) for r, n in zip(reached, names)]
    out = counts[0]
    for c in counts[1:]:
        out = out.join(c, "day", "left")
    return out.select("day", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names])


FUNNEL_CONVERSION_SQL = f"""
WITH e AS (SELECT user_id, action, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM {ONCE}),
v AS (SELECT day, user_id, min(ts_ms) AS v FROM e WHERE action = 'view' GROUP BY 1, 2),
c AS (SELECT v.*, (SELECT min(ts_ms) FROM e WHERE e.day = v.day AND e.user_id = v.user_id
                   AND action = 'cart' AND ts_ms >= v.v) AS c FROM v),
o AS (SELECT c.*, (SELECT min(ts_ms) FROM e WHERE e.day = c.day AND e.user_id = c.user_id
                   AND action = 'order' AND ts_ms >= c.c) AS o FROM c),
p AS (SELECT o.*, (SELECT min(ts_ms) FROM e WHERE e.day = o.day AND e.user_id = o.user_id
                   AND action = 'pay' AND ts_ms >= o.o) AS p FROM o)
SELECT day, count(*) AS viewers, count(c) AS carters, count(o) AS orderers, count(p) AS payers
FROM p GROUP BY day
"""
