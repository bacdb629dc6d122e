"""Join and enrichment jobs: window, interval and unwindowed stream joins,
static and refreshing dimension lookups, full joins of lifetime totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import as_of, interval_join, window_join
from tidewater.operators.scan import key_sizes
from tidewater.operators.windows import event_time
from tidewater.plans.warehouse import parse_logins, parse_recharges
from tidewater.sources.tables import actions_of, log_records, newest_snapshot, read_table

MONEY = "decimal(22,2)"
ONCE = "(SELECT DISTINCT * FROM actions)"


def _views_clicks(spark: SparkSession, folder: str, size: str | None):
    both = actions_of(spark, folder, "view", "click", cols=["user_id", "seq", "ts_ms", "action"])
    if size:
        both = both.withColumn("window_start", F.window(event_time(), size).start)
    views = both.where(F.col("action") == "view").drop("action") \
        .withColumnRenamed("seq", "view_seq").withColumnRenamed("ts_ms", "view_ms")
    clicks = both.where(F.col("action") == "click").drop("action") \
        .withColumnRenamed("seq", "click_seq").withColumnRenamed("ts_ms", "click_ms")
    return views, clicks


def window_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a user's view and click in the same 1 s tumbling window."""
    views, clicks = _views_clicks(spark, folder, "1 second")
    out = window_join(views, clicks, ["user_id"], "window_start")
    return out.select("user_id", "window_start", "view_seq", "click_seq", "view_ms", "click_ms")


_VC = f"""
WITH o AS {ONCE},
v AS (SELECT user_id, seq AS view_seq, ts_ms AS view_ms, view_ms - (((view_ms % 1000) + 1000) % 1000) AS w
      FROM o WHERE action = 'view'),
c AS (SELECT user_id, seq AS click_seq, ts_ms AS click_ms, click_ms - (((click_ms % 1000) + 1000) % 1000) AS w
      FROM o WHERE action = 'click')
"""

WINDOW_INNER_JOIN_SQL = _VC + """
SELECT v.user_id, epoch_ms(v.w) AS window_start, view_seq, click_seq, view_ms, click_ms
FROM v JOIN c ON v.user_id = c.user_id AND v.w = c.w
"""


def window_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Views left-joined to clicks of the same user in the same 1 s window."""
    views, clicks = _views_clicks(spark, folder, "1 second")
    out = window_join(views, clicks, ["user_id"], "window_start", "left")
    return out.select("user_id", "window_start", "view_seq", "click_seq", "view_ms", "click_ms")


WINDOW_LEFT_JOIN_SQL = _VC + """
SELECT v.user_id, epoch_ms(v.w) AS window_start, view_seq, click_seq, view_ms, click_ms
FROM v LEFT JOIN c ON v.user_id = c.user_id AND v.w = c.w
"""


def interval_join_views_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each view with every click of the same user within one second either side."""
    views, clicks = _views_clicks(spark, folder, None)
    out = interval_join(views, clicks, ["user_id"], "view_ms", "click_ms", -1000, 1000)
    return out.select("user_id", "view_seq", "click_seq", "view_ms", "click_ms")


INTERVAL_JOIN_SQL = _VC + """
SELECT v.user_id, view_seq, click_seq, view_ms, click_ms
FROM v JOIN c ON v.user_id = c.user_id AND c.click_ms BETWEEN v.view_ms - 1000 AND v.view_ms + 1000
"""


def stream_join_ttl(spark: SparkSession, folder: str, ttl_ms: int = 86_400_000) -> DataFrame:
    """Orders and payments of the same user and item at most ``ttl_ms`` apart."""
    both = actions_of(spark, folder, "order", "pay", cols=["user_id", "item_id", "seq", "ts_ms", "action"]) \
        .where(F.col("item_id").isNotNull()) \
        .select("user_id", "item_id", "seq", "ts_ms", "action")
    orders = both.where(F.col("action") == "order").select(
        "user_id", "item_id", F.col("seq").alias("order_seq"), F.col("ts_ms").alias("order_ms"))
    pays = both.where(F.col("action") == "pay").select(
        "user_id", "item_id", F.col("seq").alias("pay_seq"), F.col("ts_ms").alias("pay_ms"))
    out = interval_join(orders, pays, ["user_id", "item_id"], "order_ms", "pay_ms", -ttl_ms, ttl_ms)
    return out.select("user_id", "item_id", "order_seq", "pay_seq", "order_ms", "pay_ms")


STREAM_JOIN_TTL_SQL = f"""
WITH o AS (SELECT * FROM {ONCE} WHERE item_id IS NOT NULL)
SELECT a.user_id, a.item_id, a.seq AS order_seq, b.seq AS pay_seq, a.ts_ms AS order_ms, b.ts_ms AS pay_ms
FROM o a JOIN o b ON a.user_id = b.user_id AND a.item_id = b.item_id
 AND a.action = 'order' AND b.action = 'pay' AND abs(a.ts_ms - b.ts_ms) <= 86400000
"""


def window_aggregate_join(spark: SparkSession, folder: str) -> DataFrame:
    """Views and clicks counted per user and 3 s window, then joined on both."""
    both = actions_of(spark, folder, "view", "click", cols=["seq", "user_id", "action", "ts_ms"]).select(
        "user_id", "action", F.window(event_time(), "3 seconds").alias("w"))
    views = both.where(F.col("action") == "view").groupBy("user_id", "w").agg(F.count(F.lit(1)).alias("views"))
    clicks = both.where(F.col("action") == "click").groupBy("user_id", "w").agg(F.count(F.lit(1)).alias("clicks"))
    out = views.join(clicks, ["user_id", "w"])
    return out.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "views", "clicks")


WINDOW_AGGREGATE_JOIN_SQL = f"""
WITH o AS (SELECT user_id, action, ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS w FROM {ONCE}),
v AS (SELECT user_id, w, count(*) AS views FROM o WHERE action = 'view' GROUP BY 1, 2),
c AS (SELECT user_id, w, count(*) AS clicks FROM o WHERE action = 'click' GROUP BY 1, 2)
SELECT v.user_id, epoch_ms(v.w) AS window_start, epoch_ms(v.w + 3000) AS window_end, views, clicks
FROM v JOIN c ON v.user_id = c.user_id AND v.w = c.w
"""


def join_static_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Recharges inner-joined to the current (newest) profile table."""
    pays = actions_of(spark, folder, "recharge", cols=["seq", "user_id", "amount"])
    profiles = newest_snapshot(read_table(spark, folder, "profile_snapshots")) \
        .select("user_id", "user_name", "region", "club")
    return pays.join(profiles, "user_id").select("seq", "user_id", "amount", "user_name", "region", "club")


_NEWEST = "(SELECT * FROM profile_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM profile_snapshots))"

JOIN_STATIC_PROFILES_SQL = f"""
SELECT a.seq, a.user_id, a.amount, p.user_name, p.region, p.club
FROM {ONCE} a JOIN {_NEWEST} p ON a.user_id = p.user_id WHERE a.action = 'recharge'
"""


def full_join_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime login and recharge totals per user; a missing side is null.

    Written as one conditional aggregate over the union of both streams rather
    than a full join of two aggregates: one shuffle, and it also runs on a
    stream, where a full join of two aggregates is not allowed.
    """
    records = log_records(spark, folder).where(F.col("topic").isin("user_login", "user_recharge"))
    logins = parse_logins(records.where(F.col("topic") == "user_login")) \
        .select("user_id", "ts", F.lit(None).cast("double").alias("amount"), F.lit(True).alias("is_login"))
    pays = parse_recharges(records.where(F.col("topic") == "user_recharge")) \
        .select("user_id", "ts", "amount", F.lit(False).alias("is_login"))
    both = logins.unionByName(pays)
    agg = both.groupBy("user_id").agg(
        F.count_if("is_login").alias("_l"), F.max(F.when(F.col("is_login"), F.col("ts"))).alias("last_login"),
        F.count_if(~F.col("is_login")).alias("_r"),
        F.sum(F.when(~F.col("is_login"), F.coalesce("amount", F.lit(0.0)))).alias("recharge_amount"))
    return agg.select("user_id", F.nullif("_l", F.lit(0)).alias("logins"), "last_login",
                      F.nullif("_r", F.lit(0)).alias("recharges"), "recharge_amount")


FULL_JOIN_LIFETIME_TOTALS_SQL = """
WITH p AS (
  SELECT topic,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.user_id') END AS user_id,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.login_ms') AS BIGINT) END AS login_ms,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.paid_ms') AS BIGINT) END AS paid_ms,
         CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) END AS amount
  FROM log_records WHERE topic IN ('user_login', 'user_recharge') AND value IS NOT NULL),
l AS (SELECT user_id, count(*) AS logins, epoch_ms(max(login_ms)) AS last_login FROM p
      WHERE topic = 'user_login' AND user_id IS NOT NULL AND login_ms IS NOT NULL GROUP BY 1),
r AS (SELECT user_id, count(*) AS recharges, sum(coalesce(amount, 0))::DOUBLE AS recharge_amount FROM p
      WHERE topic = 'user_recharge' AND user_id IS NOT NULL AND paid_ms IS NOT NULL GROUP BY 1)
SELECT coalesce(l.user_id, r.user_id) AS user_id, logins, last_login, recharges, recharge_amount
FROM l FULL JOIN r ON l.user_id = r.user_id
"""


def _snapshot_versions(profiles: DataFrame) -> DataFrame:
    return profiles.select("snapshot_ts").distinct()


def refreshing_dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Recharges enriched from the profile snapshot in force when each arrived.

    The version in force is found by an as-of scan over arrival time; the
    profile row is then an equi-join on (version, user).
    """
    pays = actions_of(spark, folder, "recharge", cols=["seq", "user_id", "arrival_ts"])
    profiles = read_table(spark, folder, "profile_snapshots")
    versioned = as_of(pays, _snapshot_versions(profiles), [], F.unix_micros("arrival_ts"),
                      F.unix_micros("snapshot_ts"), ["snapshot_ts"], "seq")
    facts = versioned.select("seq", "user_id", F.col("_asof.snapshot_ts").alias("snapshot_ts"))
    dim = profiles.select("snapshot_ts", "user_id", "region", "club")
    return facts.join(dim, ["snapshot_ts", "user_id"], "left").select("seq", "user_id", "snapshot_ts", "region", "club")


REFRESHING_DIMENSION_LOOKUP_SQL = f"""
WITH a AS (SELECT seq, user_id, arrival_ts FROM {ONCE} WHERE action = 'recharge'),
v AS (SELECT a.seq, a.user_id, (SELECT max(snapshot_ts) FROM profile_snapshots s WHERE s.snapshot_ts <= a.arrival_ts) AS vt
      FROM a)
SELECT v.seq, v.user_id, v.vt AS snapshot_ts, p.region, p.club
FROM v LEFT JOIN profile_snapshots p ON p.snapshot_ts = v.vt AND p.user_id = v.user_id
"""


def region_revenue_rank(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Daily paid revenue per region (region from the snapshot in force at event
    time, 'unknown' when none), top ``n`` regions per day."""
    from tidewater.operators.aggregates import top_n

    pays = actions_of(spark, folder, "pay", cols=["event_id", "seq", "user_id", "amount", "ts_ms"]) \
        .where(F.col("amount").isNotNull()) \
        .select("event_id", "seq", "user_id", "amount", "ts_ms")
    first = pays.groupBy("event_id").agg(F.min_by(F.struct("seq", "user_id", "amount", "ts_ms"), F.col("seq")).alias("r"))
    pays = first.select("r.*")
    profiles = read_table(spark, folder, "profile_snapshots")
    versioned = as_of(pays, _snapshot_versions(profiles), [], F.col("ts_ms") * 1000,
                      F.unix_micros("snapshot_ts"), ["snapshot_ts"], "seq")
    facts = versioned.select("user_id", "amount", "ts_ms", F.col("_asof.snapshot_ts").alias("snapshot_ts"))
    dim = profiles.select("snapshot_ts", "user_id", "region")
    joined = facts.join(dim, ["snapshot_ts", "user_id"], "left")
    daily = joined.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("day"),
                           F.coalesce("region", F.lit("unknown")).alias("region")) \
        .agg(F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("pays"))
    ranked = top_n(daily, ["day"], [F.col("revenue").desc(), F.col("region").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "region", "revenue", "pays")


REGION_REVENUE_RANK_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn
           FROM actions WHERE action = 'pay' AND amount IS NOT NULL) WHERE rn = 1),
v AS (SELECT p.*, (SELECT max(snapshot_ts) FROM profile_snapshots s WHERE epoch_ms(s.snapshot_ts) <= p.ts_ms) AS vt FROM p),
j AS (SELECT CAST(epoch_ms(v.ts_ms) AS DATE) AS day, coalesce(s.region, 'unknown') AS region, v.amount
      FROM v LEFT JOIN profile_snapshots s ON s.snapshot_ts = v.vt AND s.user_id = v.user_id),
d AS (SELECT day, region, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS pays FROM j GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, region) AS rank FROM d)
SELECT day, rank::INT AS rank, region, revenue, pays FROM r WHERE rank <= 3
"""


def sessionized_engagement(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Per-user sessions of de-duplicated events split by gaps over 30 minutes,
    with views, payments and paid amount, and the region of the user's newest
    profile snapshot at or before the session start."""
    from tidewater.operators.windows import sessions

    raw = read_table(spark, folder, "actions")
    first = raw.groupBy("event_id").agg(
        F.min_by(F.struct("seq", "user_id", "action", "amount", "ts_ms"), F.col("seq")).alias("r"))
    df = first.select("r.*")
    sizes = key_sizes(raw, ["user_id"], "ts_ms")
    out = sessions(df, ["user_id"], "ts_ms", "seq", gap_ms, [
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "pay").alias("pays"),
        F.coalesce(F.sum(F.when(F.col("action") == "pay", F.col("amount"))), F.lit(0)).cast(MONEY).alias("paid_amount"),
    ], sizes=sizes)
    profiles = read_table(spark, folder, "profile_snapshots").select("user_id", "snapshot_ts", "region")
    # Sessions of a user lie more than the gap apart, so even the busiest user has few.
    with_region = as_of(out, profiles, ["user_id"], F.col("session_start_ms") * 1000, F.unix_micros("snapshot_ts"),
                        ["region"], "session_no", sizes=sizes)
    return with_region.select(
        "user_id", F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis("session_last_ms").alias("session_end"), "events", "views", "pays", "paid_amount",
        F.col("_asof.region").alias("region"))


SESSIONIZED_ENGAGEMENT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM actions) WHERE rn = 1),
o AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS p FROM d),
g AS (SELECT *, sum(CASE WHEN p IS NULL OR ts_ms - p > 1800000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o),
s AS (SELECT user_id, sid, min(ts_ms) AS s0, max(ts_ms) AS s1, count(*) AS events,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'pay') AS pays,
             CAST(coalesce(sum(amount) FILTER (WHERE action = 'pay'), 0) AS DECIMAL(22,2)) AS paid_amount
      FROM g GROUP BY user_id, sid)
SELECT user_id, epoch_ms(s0) AS session_start, epoch_ms(s1) AS session_end, events, views, pays, paid_amount,
       (SELECT arg_max(region, snapshot_ts) FROM profile_snapshots p
         WHERE p.user_id = s.user_id AND epoch_ms(p.snapshot_ts) <= s.s0) AS region
FROM s
"""


def attach_side_file(spark: SparkSession, folder: str, prefix: str = "landing/notes/") -> DataFrame:
    """Error events with the whole content of a shared text file attached.

    The side file is the least-named file under ``prefix``; its lines are joined in
    order into one value.  Events meet it by its name, so the content is broadcast
    only if its measured size allows.
    """
    lines = read_table(spark, folder, "text_lines").where(F.col("file_name").startswith(prefix))
    chosen = lines.agg(F.min("file_name").alias("side_name"))
    content = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))),
                                       lambda r: r["line"]), "\n")
    side = lines.join(chosen, lines["file_name"] == chosen["side_name"], "left_semi") \
        .groupBy(F.col("file_name").alias("side_name")).agg(content.alias("side_text"))
    errors = actions_of(spark, folder, "error", cols=["seq", "user_id"]).withColumn("side_name", chosen.scalar())
    return errors.join(side, "side_name", "left").select("seq", "user_id", "side_text")


ATTACH_SIDE_FILE_SQL = f"""
WITH f AS (SELECT min(file_name) AS f FROM text_lines WHERE starts_with(file_name, 'landing/notes/')),
t AS (SELECT string_agg(line, chr(10) ORDER BY line_no) AS side_text FROM text_lines WHERE file_name = (SELECT f FROM f))
SELECT seq, user_id, (SELECT side_text FROM t) AS side_text FROM {ONCE} WHERE action = 'error'
"""
