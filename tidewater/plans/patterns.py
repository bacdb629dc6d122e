"""Event pattern jobs over user events: failure streaks, adjacent sequences,
repeated and relaxed loops, followed-by, negations, loops with a stop and patterns
given as steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.matcher import Step, match_steps
from tidewater.operators.patterns import adjacent_sequence, band_pairs, first_later, run_numbers, streaks
from tidewater.operators.scan import Ordering, by_key_size, key_sizes, neighbours, prefix_scan, prepare, running_count, running_max
from tidewater.sources.tables import actions_rows

ONCE = "(SELECT DISTINCT * FROM actions)"
ORDER = ["ts_ms", "seq"]


def login_fail_alerts(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Alert on a user's ``n``-th consecutive failed login and each further one (arrival order)."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    out = streaks(df, ["user_id"], ["seq"], F.col("action") == "login_fail", dedupe=True)
    return out.where(F.col("streak") >= n).select("user_id", "seq", "ts_ms", "streak")


LOGIN_FAIL_ALERTS_SQL = f"""
WITH o AS (SELECT user_id, seq, ts_ms, action,
                  row_number() OVER (PARTITION BY user_id ORDER BY seq) AS pos FROM {ONCE}),
r AS (SELECT *, max(CASE WHEN action <> 'login_fail' THEN pos END)
                OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS miss FROM o)
SELECT user_id, seq, ts_ms, (pos - coalesce(miss, 0))::INT AS streak FROM r
WHERE action = 'login_fail' AND pos - coalesce(miss, 0) >= 3
"""


def status_sequence_matches(spark: SparkSession, folder: str, within_ms: int = 1000) -> DataFrame:
    """Three adjacent events login, failed login, login within ``within_ms``, per user in time order."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    a = F.col("action")
    m = adjacent_sequence(df, ["user_id"], ORDER, [a == "login", a == "login_fail", a == "login"], [], dedupe=True)
    second, third = F.element_at("_next", 1), F.element_at("_next", 2)
    m = m.where(third["ts_ms"] - F.col("ts_ms") < within_ms)
    return m.select("user_id", F.col("seq").alias("first_seq"), second["seq"].alias("second_seq"),
                    third["seq"].alias("third_seq"), F.col("ts_ms").alias("first_ms"), third["ts_ms"].alias("last_ms"))


STATUS_SEQUENCE_MATCHES_SQL = f"""
WITH o AS (SELECT user_id, seq, ts_ms, action,
                  lead(action, 1) OVER w AS a1, lead(seq, 1) OVER w AS s1,
                  lead(action, 2) OVER w AS a2, lead(seq, 2) OVER w AS s2, lead(ts_ms, 2) OVER w AS t2
           FROM {ONCE} WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, seq AS first_seq, s1 AS second_seq, s2 AS third_seq, ts_ms AS first_ms, t2 AS last_ms
FROM o WHERE action = 'login' AND a1 = 'login_fail' AND a2 = 'login' AND t2 - ts_ms < 1000
"""


def repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every contiguous part of every run of consecutive failed logins per user."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    runs = run_numbers(df, ["user_id"], ORDER, F.col("action") == "login_fail", dedupe=True).where("_member")
    a = runs.select("user_id", "_run", F.col("_pos").alias("p1"), F.col("seq").alias("first_seq"))
    b = runs.select("user_id", "_run", F.col("_pos").alias("p2"), F.col("seq").alias("last_seq"))
    pairs = a.join(b, ["user_id", "_run"]).where(F.col("p1") <= F.col("p2"))
    return pairs.select("user_id", "first_seq", "last_seq", (F.col("p2") - F.col("p1") + 1).cast("int").alias("length"))


REPEATED_RUNS_SQL = f"""
WITH o AS (SELECT user_id, seq, action, row_number() OVER w AS pos,
                  sum(CASE WHEN action <> 'login_fail' THEN 1 ELSE 0 END) OVER w AS run
           FROM {ONCE} WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING)),
f AS (SELECT * FROM o WHERE action = 'login_fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, (b.pos - a.pos + 1)::INT AS length
FROM f a JOIN f b ON a.user_id = b.user_id AND a.run = b.run AND a.pos <= b.pos
"""


def loop_contiguity(spark: SparkSession, folder: str, within_ms: int = 10_000) -> DataFrame:
    """Relaxed loops of failed logins: any stretch of a user's failures (other
    events skipped) whose first and last are less than ``within_ms`` apart."""
    fails = actions_rows(spark, folder, "login_fail", cols=["user_id", "seq", "ts_ms"])
    staged, order = prepare(fails, ["user_id"], ORDER, dedupe=True)
    numbered = prefix_scan(staged, order, {"pos": running_count()}).drop(*order.part)
    pairs = band_pairs(numbered, numbered, ["user_id"], "ts_ms", "seq", within_ms, strict_after=False)
    return pairs.select("user_id", F.col("l_seq").alias("first_seq"), F.col("r_seq").alias("last_seq"),
                        (F.col("r_pos") - F.col("l_pos") + 1).cast("int").alias("length"))


LOOP_CONTIGUITY_SQL = f"""
WITH f AS (SELECT user_id, seq, ts_ms, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS pos
           FROM {ONCE} WHERE action = 'login_fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, (b.pos - a.pos + 1)::INT AS length
FROM f a JOIN f b ON a.user_id = b.user_id AND a.pos <= b.pos AND b.ts_ms - a.ts_ms < 10000
"""


def followed_by_any(spark: SparkSession, folder: str, within_ms: int = 5000) -> DataFrame:
    """Each order with every later payment of the same user within ``within_ms``."""
    both = actions_rows(spark, folder, "order", "pay", cols=["user_id", "seq", "ts_ms", "action"]).distinct()
    orders = both.where(F.col("action") == "order").drop("action")
    pays = both.where(F.col("action") == "pay").drop("action")
    pairs = band_pairs(orders, pays, ["user_id"], "ts_ms", "seq", within_ms)
    return pairs.select("user_id", F.col("l_seq").alias("order_seq"), F.col("r_seq").alias("pay_seq"))


FOLLOWED_BY_ANY_SQL = f"""
WITH o AS {ONCE}
SELECT a.user_id, a.seq AS order_seq, b.seq AS pay_seq
FROM o a JOIN o b ON a.user_id = b.user_id AND a.action = 'order' AND b.action = 'pay'
 AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq)) AND b.ts_ms - a.ts_ms < 5000
"""


def negation_patterns(spark: SparkSession, folder: str, within_ms: int = 60_000) -> DataFrame:
    """Carts followed by an order within ``within_ms`` with no view between
    (``not_followed_by``), and carts not directly followed by a view (``not_next``)."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    a, order = F.col("action"), F.col("_later")

    def found(staged: DataFrame, o: Ordering) -> DataFrame:
        rows = neighbours(staged, o, ["action"], after=1)
        rows = prefix_scan(rows, o, {"_views": running_count(F.when(a == "view", F.lit(1)))}, inclusive=False)
        carts = first_later(rows, ["user_id"], "ts_ms", "seq", a == "order", ["_views"], order=o).where(a == "cart")
        followed = (order["ts"] - F.col("ts_ms") < within_ms) & (order["_views"] == F.col("_views"))
        not_viewed = F.get("_next", F.lit(0))["action"] != "view"
        matches = F.array(F.when(followed, F.struct(F.lit("not_followed_by").alias("pattern"), order["tie"].alias("order_seq"))),
                          F.when(not_viewed, F.struct(F.lit("not_next").alias("pattern"), F.lit(None).cast("long").alias("order_seq"))))
        return carts.select("user_id", F.col("seq").alias("cart_seq"), F.inline(F.array_compact(matches)))

    matched = by_key_size(df, key_sizes(df, ["user_id"], "ts_ms"), ORDER, found, dedupe=True)
    return matched.select("pattern", "user_id", "cart_seq", "order_seq")


NEGATION_PATTERNS_SQL = f"""
WITH o AS (SELECT user_id, seq, ts_ms, action,
                  lead(action) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS next_action FROM {ONCE}),
c AS (SELECT a.*, (SELECT arg_min({{'s': b.seq, 't': b.ts_ms}}, (b.ts_ms, b.seq)) FROM o b
                   WHERE b.user_id = a.user_id AND b.action = 'order'
                     AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq))) AS nx
      FROM o a WHERE a.action = 'cart')
SELECT 'not_followed_by' AS pattern, user_id, seq AS cart_seq, nx.s AS order_seq FROM c
WHERE nx IS NOT NULL AND nx.t - ts_ms < 60000 AND NOT EXISTS (
  SELECT 1 FROM o v WHERE v.user_id = c.user_id AND v.action = 'view'
    AND (v.ts_ms > c.ts_ms OR (v.ts_ms = c.ts_ms AND v.seq > c.seq))
    AND (v.ts_ms < nx.t OR (v.ts_ms = nx.t AND v.seq < nx.s)))
UNION ALL
SELECT 'not_next', user_id, seq, NULL FROM o WHERE action = 'cart' AND next_action IS NOT NULL AND next_action <> 'view'
"""


def until_segments(spark: SparkSession, folder: str) -> DataFrame:
    """After each login, every prefix of its following views, the loop stopping
    at the next logout or login."""
    df = actions_rows(spark, folder, cols=["user_id", "seq", "ts_ms", "action"])
    staged, o = prepare(df, ["user_id"], ORDER, dedupe=True)
    a = F.col("action")
    counted = prefix_scan(staged, o, {"_views": running_count(F.when(a == "view", F.lit(1)))})
    boundary = F.when(a.isin("login", "logout"),
                      F.struct(F.col("ts_ms"), F.col("seq"), (a == "login").alias("is_login"), F.col("_views")))
    marked = prefix_scan(counted, o, {"_last": running_max(boundary)}).drop(*o.part)
    last = F.col("_last")
    views = marked.where((a == "view") & last.isNotNull() & last["is_login"])
    return views.select("user_id", last["seq"].alias("login_seq"), F.col("seq").alias("last_view_seq"),
                        (F.col("_views") - last["_views"]).cast("int").alias("views"))


UNTIL_SEGMENTS_SQL = f"""
WITH o AS (SELECT user_id, seq, ts_ms, action,
                  sum(CASE WHEN action = 'view' THEN 1 ELSE 0 END) OVER w AS v,
                  max(CASE WHEN action IN ('login', 'logout') THEN {{'t': ts_ms, 's': seq}} END) OVER w AS b
           FROM {ONCE} WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING)),
j AS (SELECT o.*, l.action AS b_action, l.v AS b_v FROM o JOIN o l ON l.user_id = o.user_id AND l.seq = o.b.s)
SELECT user_id, b.s AS login_seq, seq AS last_view_seq, (v - b_v)::INT AS views FROM j
WHERE action = 'view' AND b_action = 'login'
"""


#: From looking at items to paying: some views, perhaps a cart, an order and a payment, each directly after the other.
PURCHASE = (Step("view", "action = 'view'", most=None, greedy=True), Step("cart", "action = 'cart'", least=0),
            Step("order", "action = 'order'"), Step("pay", "action = 'pay'"))
JOURNEY_KINDS = ["view", "cart", "order", "pay", "logout"]


def purchase_journeys(spark: SparkSession, folder: str, pattern: tuple[Step, ...] = PURCHASE, within_ms: int = 1_800_000) -> DataFrame:
    """Every way of a user from the first view to a payment by ``pattern``, within half an hour.

    Only views, carts, orders, payments and logouts take part, so any of them out of turn
    ends an attempt.  An event sent again counts once.  ``pattern`` may have other conditions
    and counts, but names its steps view, cart, order and pay.
    """
    events = actions_rows(spark, folder, *JOURNEY_KINDS, cols=["event_id", "seq", "user_id", "ts_ms", "action"])
    events = events.groupBy("event_id").agg(F.min(F.struct("seq", "user_id", "ts_ms", "action")).alias("e")).select("e.*")
    found = match_steps(events, "user_id", "ts_ms", "seq", list(pattern), within_ms)
    first = lambda step: F.expr(f"rows['{step}'][0]")
    return found.select("user_id", first("view").alias("start_seq"), F.size(F.col("rows")["view"]).cast("long").alias("views"), first("cart").alias("cart_seq"),
                        first("order").alias("order_seq"), first("pay").alias("pay_seq"), (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"))


PURCHASE_JOURNEYS_SQL = """
WITH e AS (SELECT event_id, min(seq) AS seq, any_value(user_id) AS user_id, any_value(ts_ms) AS ts_ms, any_value(action) AS action
           FROM actions WHERE action IN ('view', 'cart', 'order', 'pay', 'logout') GROUP BY event_id),
o AS (SELECT *, row_number() OVER w AS i, lag(action) OVER w AS a1, lag(seq) OVER w AS s1, lag(action, 2) OVER w AS a2, lag(seq, 2) OVER w AS s2,
             lag(action, 3) OVER w AS a3, row_number() OVER w - row_number() OVER (PARTITION BY user_id, action ORDER BY ts_ms, seq) AS run
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
p AS (SELECT *, CASE WHEN a2 = 'view' THEN i - 2 WHEN a2 = 'cart' AND a3 = 'view' THEN i - 3 END AS last_view FROM o WHERE action = 'pay' AND a1 = 'order')
SELECT p.user_id, v.seq AS start_seq, l.i - v.i + 1 AS views, CASE WHEN p.a2 = 'cart' THEN p.s2 END AS cart_seq, p.s1 AS order_seq, p.seq AS pay_seq, p.ts_ms - v.ts_ms AS duration_ms
FROM p JOIN o l ON l.user_id = p.user_id AND l.i = p.last_view JOIN o v ON v.user_id = l.user_id AND v.action = 'view' AND v.run = l.run AND v.i <= l.i
WHERE p.ts_ms - v.ts_ms < 1800000
"""
