"""Window jobs over user behaviour events.

Event time is ``ts_ms`` as a UTC timestamp; every row counts however late,
because these are batch results over the whole log.  A row delivered twice
(same ``seq``) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import neighbours, prepare
from tidewater.operators.windows import count_windows, event_time, hop, row_numbers, sessions, tumble
from tidewater.sources.tables import actions, actions_of, actions_rows, read_table

MONEY = "decimal(22,2)"
ONCE = "(SELECT DISTINCT * FROM actions)"


def hop_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, event counts and amounts in 5 s windows sliding every 2 s."""
    df = actions(spark, folder, cols=["seq", "user_id", "ts_ms", "amount"])
    return hop(df, ["user_id"], event_time(), "5 seconds", "2 seconds", [
        F.count(F.lit(1)).alias("events"), F.sum("amount").cast(MONEY).alias("amount")])


HOP_WINDOW_SQL = f"""
WITH s AS (SELECT user_id, amount, ts_ms, unnest(generate_series(
             ts_ms - (((ts_ms % 2000) + 2000) % 2000) - 4000, ts_ms - (((ts_ms % 2000) + 2000) % 2000), 2000)) AS ws
           FROM {ONCE})
SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS events,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM s WHERE ws + 5000 > ts_ms GROUP BY user_id, ws
"""


def session_window(spark: SparkSession, folder: str, gap_ms: int = 2000) -> DataFrame:
    """Per user, activity sessions split by gaps of more than ``gap_ms``."""
    df = actions_rows(spark, folder, cols=["user_id", "ts_ms", "seq"])
    out = sessions(df, ["user_id"], "ts_ms", "seq", gap_ms, [F.count(F.lit(1)).alias("events")], dedupe=True)
    return out.select("user_id", F.timestamp_millis("session_start_ms").alias("session_start"),
                      F.timestamp_millis(F.col("session_last_ms") + gap_ms).alias("session_end"), "events")


SESSION_WINDOW_SQL = f"""
WITH o AS (SELECT user_id, ts_ms, seq, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS p FROM {ONCE}),
g AS (SELECT *, sum(CASE WHEN p IS NULL OR ts_ms - p > 2000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 2000) AS session_end, count(*) AS events
FROM g GROUP BY user_id, sid
"""


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10 s window: summed amount, other fields from the first-arrived row."""
    df = actions(spark, folder, cols=["seq", "user_id", "action", "item_id", "amount", "ts_ms"])
    first = F.min_by(F.struct("seq", "action", "item_id"), F.col("seq"))
    out = tumble(df, ["user_id"], event_time(), "10 seconds",
                 [F.sum("amount").cast(MONEY).alias("amount"), first.alias("_f")])
    return out.select("user_id", "window_start", "amount", F.col("_f.seq").alias("first_seq"),
                      F.col("_f.action").alias("first_action"), F.col("_f.item_id").alias("first_item_id"))


WINDOW_REDUCE_SQL = f"""
SELECT user_id, epoch_ms(ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount, min(seq) AS first_seq,
       arg_min({{'a': action}}, seq).a AS first_action, arg_min({{'i': item_id}}, seq).i AS first_item_id
FROM {ONCE} GROUP BY user_id, 2
"""


def window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, sum, count and integer average of readings in 10 s windows sliding 5 s."""
    df = actions_of(spark, folder, "heartbeat", cols=["seq", "user_id", "apm", "ts_ms"]).where(F.col("apm").isNotNull())
    out = hop(df, ["user_id"], event_time(), "10 seconds", "5 seconds", [
        F.sum(F.col("apm").cast("long")).alias("sum_apm"), F.count(F.lit(1)).alias("cnt")])
    return out.select("user_id", "window_end", "sum_apm", "cnt", F.expr("sum_apm div cnt").alias("avg_apm"))


WINDOW_AVERAGE_SQL = f"""
WITH s AS (SELECT user_id, apm, ts_ms, unnest(generate_series(
             ts_ms - (((ts_ms % 5000) + 5000) % 5000) - 5000, ts_ms - (((ts_ms % 5000) + 5000) % 5000), 5000)) AS ws
           FROM {ONCE} WHERE action = 'heartbeat' AND apm IS NOT NULL)
SELECT user_id, epoch_ms(ws + 10000) AS window_end, sum(apm)::BIGINT AS sum_apm, count(*) AS cnt,
       CAST(trunc(sum(apm)::DOUBLE / count(*)) AS BIGINT) AS avg_apm
FROM s WHERE ws + 10000 > ts_ms GROUP BY user_id, ws
"""


def window_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 10 s window contents, sorted by arrival, with the window bounds."""
    df = actions(spark, folder, cols=["seq", "user_id", "action", "ts_ms"])
    rows = F.sort_array(F.collect_list(F.struct("seq", "action", "ts_ms")))
    return tumble(df, ["user_id"], event_time(), "10 seconds", [rows.alias("rows")])


WINDOW_COLLECT_SQL = f"""
SELECT user_id, epoch_ms(ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start,
       epoch_ms(ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000) AS window_end,
       list({{'seq': seq, 'action': action, 'ts_ms': ts_ms}} ORDER BY seq) AS rows
FROM {ONCE} GROUP BY user_id, 2, 3
"""


def arrival_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts per action in 1-minute tumbling windows of arrival time."""
    df = actions(spark, folder, cols=["seq", "action", "arrival_ts"])
    out = tumble(df, ["action"], F.col("arrival_ts"), "1 minute", [F.count(F.lit(1)).alias("events")])
    return out.select("window_start", "action", "events")


ARRIVAL_TIME_WINDOW_SQL = f"""
SELECT date_trunc('minute', arrival_ts) AS window_start, action, count(*) AS events FROM {ONCE} GROUP BY 1, 2
"""


def window_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, action) pairs per 1-minute event-time window."""
    df = read_table(spark, folder, "actions")
    return df.select(F.window(event_time(), "1 minute").start.alias("window_start"), "user_id", "action").distinct()


WINDOW_DISTINCT_SQL = """
SELECT DISTINCT epoch_ms(ts_ms - (((ts_ms % 60000) + 60000) % 60000)) AS window_start, user_id, action FROM actions
"""


def count_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, every two consecutive events in arrival order; an odd last row is dropped."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "amount"])
    win = count_windows(df, ["user_id"], ["seq"], 2, dedupe=True)
    out = win.groupBy("user_id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"), F.max("seq").alias("second_seq"),
        F.sum("amount").cast(MONEY).alias("amount"))
    return out.where(F.col("_n") == 2).drop("_n")


COUNT_WINDOW_SQL = f"""
WITH n AS (SELECT user_id, seq, amount, (row_number() OVER (PARTITION BY user_id ORDER BY seq) + 1) // 2 AS window_no
           FROM {ONCE})
SELECT user_id, window_no, min(seq) AS first_seq, max(seq) AS second_seq, CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM n GROUP BY user_id, window_no HAVING count(*) = 2
"""


def capped_time_window(spark: SparkSession, folder: str, cap: int = 3) -> DataFrame:
    """In each 10 s arrival window over all users, groups of ``cap`` rows; the rest at window end."""
    df = actions_rows(spark, folder, cols=["seq", "arrival_ts"]) \
        .select("seq", F.window("arrival_ts", "10 seconds").start.alias("window_start"))
    numbered = row_numbers(df, ["window_start"], ["seq"], "_rn", dedupe=True)
    groups = numbered.withColumn("group_no", F.floor((F.col("_rn") - 1) / cap).cast("long") + 1)
    out = groups.groupBy("window_start", "group_no").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).cast("int").alias("rows"))
    return out.withColumn("closed_by", F.when(F.col("rows") == cap, "count").otherwise("end"))


CAPPED_TIME_WINDOW_SQL = f"""
WITH w AS (SELECT seq, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start FROM {ONCE}),
n AS (SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY seq) - 1) // 3 + 1 AS group_no FROM w)
SELECT window_start, group_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*)::INT AS rows,
       CASE WHEN count(*) = 3 THEN 'count' ELSE 'end' END AS closed_by
FROM n GROUP BY window_start, group_no
"""


def evicting_window(spark: SparkSession, folder: str, every: int = 2, evict: str = "heartbeat") -> DataFrame:
    """Per user and 3 s window, panes of ``every`` rows; ``evict`` rows removed after numbering."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "action", "ts_ms"]).select("user_id", "seq", "action",
                                       F.window(event_time(), "3 seconds").start.alias("window_start"))
    panes = count_windows(df, ["user_id", "window_start"], ["seq"], every, dedupe=True).withColumnRenamed("window_no", "pane_no")
    kept = panes.where(F.col("action") != evict)
    return kept.groupBy("user_id", "window_start", "pane_no").agg(F.sort_array(F.collect_list("seq")).alias("seqs"))


EVICTING_WINDOW_SQL = f"""
WITH w AS (SELECT user_id, seq, action, epoch_ms(ts_ms - (((ts_ms % 3000) + 3000) % 3000)) AS window_start FROM {ONCE}),
n AS (SELECT *, (row_number() OVER (PARTITION BY user_id, window_start ORDER BY seq) - 1) // 2 + 1 AS pane_no FROM w)
SELECT user_id, window_start, pane_no, list(seq ORDER BY seq) AS seqs
FROM n WHERE action <> 'heartbeat' GROUP BY user_id, window_start, pane_no
"""


def over_rows_window(spark: SparkSession, folder: str, preceding: int = 2) -> DataFrame:
    """Per heartbeat, count and sum of readings over it and the user's
    ``preceding`` previous heartbeats in event-time order."""
    df = actions_rows(spark, folder, "heartbeat", cols=["seq", "user_id", "ts_ms", "apm"])
    staged, order = prepare(df, ["user_id"], ["ts_ms", "seq"], dedupe=True)
    out = neighbours(staged, order, ["apm"], before=preceding)
    values = F.filter(F.concat(F.transform("_prev", lambda r: r["apm"]), F.array(F.col("apm"))),
                      lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    return out.select("seq", "user_id", "ts_ms", (F.size("_prev") + 1).cast("long").alias("cnt"),
                      F.when(F.size(values) > 0, total).alias("sum_apm"))


OVER_ROWS_WINDOW_SQL = f"""
SELECT seq, user_id, ts_ms, count(*) OVER w AS cnt, sum(apm) OVER w::BIGINT AS sum_apm
FROM {ONCE} WHERE action = 'heartbeat'
WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
