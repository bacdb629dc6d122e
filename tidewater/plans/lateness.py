"""Late-data jobs: watermark replay, windows with allowed lateness, ranked
windows emitted at the watermark, trailing sums with expiry, and timeouts.

Each job replays the log in arrival (``seq``) order; the watermark is the
greatest event time seen so far over all users.  Rows whose clock runs more than
a day ahead of their arrival are invalid and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.fold import KeyedStep, keyed_fold
from tidewater.operators.lateness import classify_lateness, first_reaching, max_seen, valid_clock
from tidewater.operators.scan import ordering, prefix_scan, running_min, running_sum
from tidewater.sources.tables import actions, actions_rows

MONEY = "decimal(22,2)"
VALID = "(SELECT DISTINCT * FROM actions WHERE ts_ms - epoch_us(arrival_ts) // 1000 <= 86400000)"
# Oracle helper: greatest event time over earlier valid rows (seq order), per row.
_SEEN = """max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _valid_actions(spark: SparkSession, folder: str, cols: list[str], once: bool = True) -> DataFrame:
    """Valid events (clock at most a day ahead of arrival) with ``cols``.

    With ``once=False`` redelivered copies are kept, for jobs that remove them
    in a later shuffle (``dedupe`` of the scans).
    """
    need = list(dict.fromkeys([*cols, "ts_ms", "arrival_ts"]))
    rows = actions(spark, folder, cols=need) if once else actions_rows(spark, folder, cols=need)
    return rows.where(valid_clock()).select(*cols)


def watermark_replay(spark: SparkSession, folder: str, delay_ms: int = 1000) -> DataFrame:
    """Each valid event with the watermark it met (greatest earlier time minus
    ``delay_ms``) and whether it was behind it."""
    df = _valid_actions(spark, folder, ["seq", "ts_ms"], once=False)
    seen = max_seen(df, dedupe=True)
    wm = F.col("max_seen") - delay_ms
    return seen.select("seq", "ts_ms", wm.alias("watermark_ms"),
                       F.coalesce(F.col("ts_ms") < wm, F.lit(False)).alias("late"))


WATERMARK_REPLAY_SQL = f"""
WITH v AS (SELECT seq, ts_ms, {_SEEN} - 1000 AS watermark_ms FROM {VALID})
SELECT seq, ts_ms, watermark_ms, coalesce(ts_ms < watermark_ms, false) AS late FROM v
"""


def _with_seen(spark: SparkSession, folder: str, keep: F.Column, cols: list[str]) -> DataFrame:
    """Rows matching ``keep`` with ``max_seen`` taken over all valid rows."""
    df = _valid_actions(spark, folder, list(dict.fromkeys([*cols, "action", "amount"])), once=False) \
        .select(*cols, keep.alias("_keep"))
    return max_seen(df, dedupe=True).where("_keep").drop("_keep")


def window_with_lateness_parts(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 1000,
                               lateness_ms: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """``(accepted, dropped)`` recharge rows classified against their window."""
    keep = (F.col("action") == "recharge") & F.col("amount").isNotNull()
    rows = _with_seen(spark, folder, keep, ["seq", "user_id", "action", "amount", "ts_ms"])
    staged = classify_lateness(rows, size_ms, delay_ms, lateness_ms)
    return staged.where(~F.col("dropped")), staged.where("dropped").select("seq", "user_id", "amount", "ts_ms")


def window_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10 s window: accepted recharge total, accepted rows, and revisions."""
    accepted, _ = window_with_lateness_parts(spark, folder)
    out = accepted.groupBy("user_id", "window_start_ms").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("accepted"),
        F.count_if("revision").alias("revisions"))
    return out.select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"), "total", "accepted",
                      "revisions")


def window_with_lateness_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """The results a stream would emit: per user and window, the on-time total
    when the window fires, then one revised total per accepted late row."""
    from tidewater.operators.scan import running_sum as rsum

    accepted, _ = window_with_lateness_parts(spark, folder)
    keys = ["user_id", "window_start_ms"]
    totals = prefix_scan(accepted, ordering(accepted, keys, ["seq"]), {"total": rsum("amount")})
    on_time = totals.where(~F.col("revision")).groupBy(*keys).agg(
        F.max_by("total", "seq").alias("total"), F.max("seq").alias("seq")).withColumn("emission", F.lit("on_time"))
    revised = totals.where("revision").select(*keys, "total", "seq", F.lit("revision").alias("emission"))
    out = on_time.unionByName(revised)
    return out.select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"), "seq", "emission",
                      F.col("total").cast(MONEY).alias("total"))


WINDOW_WITH_LATENESS_SQL = f"""
WITH v AS (SELECT *, {_SEEN} AS m FROM {VALID}),
r AS (SELECT user_id, amount, m, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS s FROM v
      WHERE action = 'recharge' AND amount IS NOT NULL),
a AS (SELECT * FROM r WHERE NOT coalesce(m >= s + 10000 + 21000, false))
SELECT user_id, epoch_ms(s) AS window_start, CAST(sum(amount) AS DECIMAL(22,2)) AS total, count(*) AS accepted,
       count(*) FILTER (WHERE coalesce(m >= s + 10000 + 1000, false)) AS revisions
FROM a GROUP BY user_id, s
"""


def _counted_views(spark: SparkSession, folder: str, size_ms: int, slide_ms: int, lateness_ms: int) -> DataFrame:
    """View rows exploded to the sliding windows they count in."""
    views = actions_rows(spark, folder, "view", cols=["seq", "item_id", "ts_ms", "arrival_ts"]) \
        .where(F.col("item_id").isNotNull() & valid_clock()).select("seq", "item_id", "ts_ms")
    seen = max_seen(views, dedupe=True)
    last = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slide_ms))
    first = last - (size_ms // slide_ms - 1) * slide_ms
    starts = F.sequence(first, last, F.lit(slide_ms))
    exploded = seen.withColumn("_start", F.explode(starts)) \
        .where(F.col("_start") + size_ms > F.col("ts_ms"))
    counted = F.col("max_seen").isNull() | (F.col("max_seen") < F.col("_start") + size_ms + lateness_ms)
    return exploded.withColumn("_counted", counted)


def _rank_windows(counted: DataFrame, size_ms: int, n: int) -> DataFrame:
    counts = counted.where("_counted").groupBy("_start", "item_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("_start").orderBy(F.col("views").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.timestamp_millis("_start").alias("window_start"),
                         F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
                         F.col("rank").cast("int"), "item_id", "views")


def window_top_items(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per 20 s window sliding by 10 s, counting the
    views that arrived before the watermark passed the window end."""
    return _rank_windows(_counted_views(spark, folder, 20_000, 10_000, 0), 20_000, n)


def window_top_items_late(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """As :func:`window_top_items`, with 2 s of allowed lateness."""
    return _rank_windows(_counted_views(spark, folder, 20_000, 10_000, 2_000), 20_000, n)


def too_late_views(spark: SparkSession, folder: str) -> DataFrame:
    """Side output: views that counted in none of their windows."""
    counted = _counted_views(spark, folder, 20_000, 10_000, 2_000)
    per_row = counted.groupBy("seq", "item_id", "ts_ms").agg(F.max(F.col("_counted").cast("int")).alias("_any"))
    return per_row.where(F.col("_any") == 0).drop("_any")


def _top_items_sql(lateness: int) -> str:
    return f"""
WITH v AS (SELECT seq, item_id, ts_ms, {_SEEN} AS m FROM {VALID} WHERE action = 'view' AND item_id IS NOT NULL),
w AS (SELECT *, unnest([ts_ms - (((ts_ms % 10000) + 10000) % 10000) - 10000,
                        ts_ms - (((ts_ms % 10000) + 10000) % 10000)]) AS s FROM v),
c AS (SELECT s, item_id, count(*) AS views FROM w WHERE s + 20000 > ts_ms AND (m IS NULL OR m < s + 20000 + {lateness})
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY views DESC, item_id) AS rank FROM c)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 20000) AS window_end, rank::INT AS rank, item_id, views
FROM r WHERE rank <= 3
"""


WINDOW_TOP_ITEMS_SQL = _top_items_sql(0)
WINDOW_TOP_ITEMS_LATE_SQL = _top_items_sql(2000)


def trailing_sum(spark: SparkSession, folder: str, ttl_ms: int = 2000, delay_ms: int = 1000) -> DataFrame:
    """For each reading, the sum of the user's readings not yet expired.

    A reading expires once the watermark (greatest valid time so far minus
    ``delay_ms``) reaches its time plus ``ttl_ms``.  The watermark only grows,
    so each reading has one expiry position: the first arrival whose event time
    reaches ``ts + ttl + delay``.  The trailing sum is then a running sum of
    +apm at each reading and -apm at its expiry, per user.
    """
    valid = _valid_actions(spark, folder, ["seq", "user_id", "action", "apm", "ts_ms"])
    beats = valid.where((F.col("action") == "heartbeat") & F.col("apm").isNotNull()) \
        .select("seq", "user_id", "apm", "ts_ms")
    asks = beats.select(F.col("seq").alias("_qid"), (F.col("ts_ms") + ttl_ms + delay_ms).alias("_q"))
    expiry = first_reaching(valid.select("seq", "ts_ms"), asks, "ts_ms", "_q", "seq", "_exp")
    beats = beats.join(expiry, beats["seq"] == expiry["_qid"], "left").drop("_qid") \
        .withColumn("_eff", F.when(F.col("_exp").isNotNull(), F.greatest("seq", "_exp")))
    adds = beats.select("user_id", F.col("seq").alias("_pos"), F.lit(1).alias("_k"), F.col("seq").alias("_id"),
                        F.col("apm").cast("long").alias("_d"))
    removes = beats.where(F.col("_eff").isNotNull()).select(
        "user_id", F.col("_eff").alias("_pos"), F.lit(0).alias("_k"), F.col("seq").alias("_id"),
        (-F.col("apm")).cast("long").alias("_d"))
    events = adds.unionByName(removes)
    scanned = prefix_scan(events, ordering(events, ["user_id"], ["_pos", "_k", "_id"]), {"_sum": running_sum("_d")})
    at_rows = scanned.where(F.col("_k") == 1).select(F.col("_id").alias("seq"), "_sum")
    out = beats.join(at_rows, "seq")
    own_back = F.when(F.col("_eff") == F.col("seq"), F.col("apm")).otherwise(0)
    return out.select("seq", "user_id", "apm", (F.col("_sum") + own_back).cast("long").alias("trailing_apm"))


TRAILING_SUM_SQL = f"""
WITH v AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 1000 AS w FROM {VALID}),
h AS (SELECT seq, user_id, apm, ts_ms, w FROM v WHERE action = 'heartbeat' AND apm IS NOT NULL)
SELECT a.seq, a.user_id, a.apm,
       (SELECT sum(b.apm) FROM h b WHERE b.user_id = a.user_id AND b.seq <= a.seq
          AND (b.seq = a.seq OR b.ts_ms + 2000 > a.w))::BIGINT AS trailing_apm
FROM h a
"""


def order_pay_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The matched, timed-out and late rows as three outputs."""
    rows = order_pay_outcomes(spark, folder)
    return {o: rows.where(F.col("outcome") == o) for o in ("matched", "timeout", "late")}


def order_pay_outcomes(spark: SparkSession, folder: str, within_ms: int = 5000, delay_ms: int = 1000) -> DataFrame:
    """Each order matched with the user's first later payment, timed out, or late."""
    valid = _valid_actions(spark, folder, ["seq", "user_id", "action", "ts_ms"], once=False)
    seen = max_seen(valid, dedupe=True).where(F.col("action").isin("order", "pay"))
    late = F.coalesce(F.col("ts_ms") < F.col("max_seen") - delay_ms, F.lit(False))
    staged = seen.withColumn("_late", late)
    live = staged.where(~F.col("_late")).select(
        "seq", "user_id", "action", "ts_ms", (-F.col("ts_ms")).alias("_nts"), (-F.col("seq")).alias("_nseq"))
    pay = F.when(F.col("action") == "pay", F.struct(F.col("ts_ms").alias("ts"), F.col("seq").alias("seq")))
    nxt = prefix_scan(live, ordering(live, ["user_id"], ["_nts", "_nseq"]), {"_pay": running_min(pay)},
                      inclusive=False)
    orders = nxt.where(F.col("action") == "order")
    matched = F.col("_pay").isNotNull() & (F.col("_pay.ts") - F.col("ts_ms") < within_ms)
    decided = orders.select(
        "user_id", F.col("seq").alias("order_seq"), F.col("ts_ms").alias("order_ms"),
        F.when(matched, F.col("_pay.seq")).alias("pay_seq"), F.when(matched, F.col("_pay.ts")).alias("pay_ms"),
        F.when(~matched, F.col("ts_ms") + within_ms).alias("timeout_ms"),
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("outcome"))
    lates = staged.where("_late").select(
        "user_id", F.col("seq").alias("order_seq"), F.col("ts_ms").alias("order_ms"),
        F.lit(None).cast("long").alias("pay_seq"), F.lit(None).cast("long").alias("pay_ms"),
        F.lit(None).cast("long").alias("timeout_ms"), F.lit("late").alias("outcome"))
    return decided.unionByName(lates)


ORDER_PAY_TIMEOUTS_SQL = f"""
WITH v AS (SELECT seq, user_id, action, ts_ms, {_SEEN} AS m FROM {VALID}),
o AS (SELECT *, coalesce(ts_ms < m - 1000, false) AS late FROM v WHERE action IN ('order', 'pay')),
live AS (SELECT * FROM o WHERE NOT late),
nx AS (SELECT a.*, (SELECT arg_min({{'s': b.seq, 't': b.ts_ms}}, (b.ts_ms, b.seq)) FROM live b
                    WHERE b.user_id = a.user_id AND b.action = 'pay'
                      AND (b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq > a.seq))) AS p
       FROM live a WHERE a.action = 'order')
SELECT user_id, seq AS order_seq, ts_ms AS order_ms,
       CASE WHEN p.t - ts_ms < 5000 THEN p.s END AS pay_seq, CASE WHEN p.t - ts_ms < 5000 THEN p.t END AS pay_ms,
       CASE WHEN p IS NULL OR p.t - ts_ms >= 5000 THEN ts_ms + 5000 END AS timeout_ms,
       CASE WHEN p.t - ts_ms < 5000 THEN 'matched' ELSE 'timeout' END AS outcome
FROM nx
UNION ALL
SELECT user_id, seq, ts_ms, NULL, NULL, NULL, 'late' FROM o WHERE late
"""


class PairWithTimeout(KeyedStep):
    """One pending view and one pending click per user; see :func:`pair_with_timeout`."""

    def start(self, key):
        self.key = key
        self.pending = {"view": None, "click": None}

    def _emit(self, side, seq, outcome):
        return (self.key[0], seq if side == "view" else None, seq if side == "click" else None, outcome)

    def step(self, row):
        out = []
        for side, p in self.pending.items():
            if p is not None and p[1] + self.ttl <= row.seen:
                out.append(self._emit(side, p[0], "left_only" if side == "view" else "right_only"))
                self.pending[side] = None
        side = row.action
        other = "click" if side == "view" else "view"
        if self.pending[other] is not None:
            o = self.pending[other][0]
            pair = (o, row.seq) if other == "view" else (row.seq, o)
            out.append((self.key[0], pair[0], pair[1], "paired"))
            self.pending[other] = None
        else:
            if self.pending[side] is not None:
                out.append(self._emit(side, self.pending[side][0], "replaced"))
            self.pending[side] = (row.seq, row.ts_ms)
        return out

    def finish(self):
        return [self._emit(s, p[0], "left_only" if s == "view" else "right_only")
                for s, p in self.pending.items() if p is not None]


def pair_with_timeout(spark: SparkSession, folder: str, ttl_ms: int = 2000) -> DataFrame:
    """One-to-one pairing of each user's views and clicks in arrival order.

    A row pairs with its user's pending row of the other side, or becomes the
    pending row of its side (reporting the one it replaces).  A pending row
    expires, unpaired, once the greatest event time seen over all users reaches
    its time plus ``ttl_ms``; whatever is pending at the end expires too.
    """
    rows = actions_rows(spark, folder, "view", "click", cols=["seq", "user_id", "action", "ts_ms", "arrival_ts"]) \
        .where(valid_clock()).select("seq", "user_id", "action", "ts_ms")
    seen = max_seen(rows, name="seen", inclusive=True, dedupe=True)

    class Machine(PairWithTimeout):
        ttl = ttl_ms

    return keyed_fold(seen, ["user_id"], ["seq"], Machine,
                      "user_id string, view_seq bigint, click_seq bigint, outcome string")


class RankingEmissions(KeyedStep):
    """Per window: the ranking at window end, then a revised ranking per late view."""

    n = 3

    def start(self, key):
        self.key = key
        self.counts: dict[str, int] = {}
        self.emitted = 0
        self.fired = False

    def _rank(self, seq):
        self.emitted += 1
        top = sorted(self.counts.items(), key=lambda kv: (-kv[1], kv[0]))[: self.n]
        return [(self.key[0], self.emitted, seq, r, item, views) for r, (item, views) in enumerate(top, 1)]

    def step(self, row):
        out = []
        if row.late and not self.fired:
            out += self._rank(None)
            self.fired = True
        self.counts[row.item_id] = self.counts.get(row.item_id, 0) + 1
        if row.late:
            out += self._rank(int(row.seq))
        return out

    def finish(self):
        return self._rank(None) if not self.fired else []


def window_top_items_late_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """The rankings a stream with 2 s allowed lateness emits: the ranking of
    each window when the watermark passes its end, then a revised ranking for
    every late view counted in it (no item twice within a ranking)."""
    counted = _counted_views(spark, folder, 20_000, 10_000, 2_000).where("_counted")
    late = F.col("max_seen").isNotNull() & (F.col("max_seen") >= F.col("_start") + 20_000)
    rows = counted.select("_start", "seq", "item_id", late.alias("late"))
    out = keyed_fold(rows, ["_start"], ["late", "seq"], RankingEmissions,
                     "window_start_ms bigint, emission int, seq bigint, rank int, item_id string, views bigint")
    return out.select(F.timestamp_millis("window_start_ms").alias("window_start"), "emission", "seq", "rank",
                      "item_id", "views")
