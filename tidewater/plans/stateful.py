"""Keyed state and timers: batches closed by count or deadline, rising alerts,
expiring per-key maps, timers with cancellation, de-duplication, metrics.

The sequential machines here (a batch that closes on its third row or a
deadline, an alert that arms and disarms) are :class:`KeyedStep` classes run by
:func:`tidewater.operators.fold.keyed_fold`; on a stream the same classes run
through :func:`tidewater.streaming.state.stream_fold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.fold import KeyedStep, keyed_fold
from tidewater.sources.tables import actions, actions_of, actions_rows, read_table

ONCE = "(SELECT DISTINCT * FROM actions)"


class CountOrTimeout(KeyedStep):
    """Close a batch at ``size`` rows or ``wait_us`` after its first row's arrival."""

    size = 3
    wait_us = 5_000_000

    def start(self, key):
        self.key = key
        self.seqs: list[int] = []
        self.deadline = None

    def _close(self, how):
        out = (self.key[0], self.seqs[0], len(self.seqs), list(self.seqs), how)
        self.seqs, self.deadline = [], None
        return out

    def step(self, row):
        out = []
        if self.seqs and row.at_us >= self.deadline:
            out.append(self._close("timeout"))
        if not self.seqs:
            self.deadline = row.at_us + self.wait_us
        self.seqs.append(int(row.seq))
        if len(self.seqs) == self.size:
            out.append(self._close("count"))
        return out

    def finish(self):
        return [self._close("timeout")] if self.seqs else []


def count_or_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, batches closed at three events or five seconds after their first arrival.

    Run per (user, bucket) chunk and chained over a small summary, so a busy
    account is split across tasks (:mod:`tidewater.operators.batching`); the
    :class:`CountOrTimeout` machine is the same rule for streams.
    """
    from tidewater.operators.batching import count_or_timeout_batches

    df = actions_rows(spark, folder, cols=["user_id", "seq", "arrival_ts"]) \
        .select("user_id", "seq", F.unix_micros("arrival_ts").alias("at"))
    return count_or_timeout_batches(df, "user_id", CountOrTimeout.size, CountOrTimeout.wait_us)


class RisingAlert(KeyedStep):
    """Arm a deadline on a rise, disarm on a fall, alert when the deadline passes."""

    hold_us = 5_000_000

    def start(self, key):
        self.key = key
        self.prev = None
        self.deadline = None
        self.start_seq = None

    def _fire(self):
        out = (self.key[0], self.start_seq, self.deadline)
        self.deadline, self.start_seq = None, None
        return out

    def step(self, row):
        out = []
        if self.deadline is not None and self.deadline <= row.at_us:
            out.append(self._fire())
        apm = int(row.apm)
        if self.prev is None or apm > self.prev:
            if self.deadline is None:
                self.deadline, self.start_seq = row.at_us + self.hold_us, int(row.seq)
        elif apm < self.prev:
            self.deadline, self.start_seq = None, None
        self.prev = apm
        return out

    def finish(self):
        return [self._fire()] if self.deadline is not None else []


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when a user's reading keeps rising without a fall for five seconds of arrival time."""
    df = actions_of(spark, folder, "heartbeat", cols=["user_id", "seq", "apm", "arrival_ts"]) \
        .where(F.col("apm").isNotNull()) \
        .select("user_id", "seq", "apm", F.unix_micros("arrival_ts").alias("at_us"))
    alerts = keyed_fold(df, ["user_id"], ["seq"], RisingAlert, "user_id string, start_seq bigint, alert_us bigint")
    return alerts.select("user_id", "start_seq", F.timestamp_micros("alert_us").alias("alert_ts"))


class LiveEntries(KeyedStep):
    """A per-key map of item to last write time; entries expire ``ttl_us`` after it."""

    ttl_us = 3_000_000

    def start(self, key):
        self.key = key
        self.last: dict[str, int] = {}

    def step(self, row):
        now = row.at_us
        self.last[row.item_id] = now
        floor = now - self.ttl_us
        live = sorted(i for i, t in self.last.items() if t > floor)
        # Arrival order follows seq, so an entry that has expired stays expired.
        self.last = {i: t for i, t in self.last.items() if t > floor}
        return [(int(row.seq), self.key[0], live)]


def live_entries(spark: SparkSession, folder: str, ttl_us: int = 3_000_000) -> DataFrame:
    """Per event, the user's items touched within the last three seconds of arrival time.

    Arrival order follows seq, so an item is live at a row exactly when the
    user wrote it at or before that row less than ``ttl_us`` earlier.  That is a
    time-bucketed self-join of each row with the user's writes in the window
    before it, so a busy account is split by time instead of being folded in
    one task.  (On a stream the same state is kept by :class:`LiveEntries`.)
    """
    from tidewater.operators.joins import interval_join

    rows = actions(spark, folder, cols=["user_id", "seq", "item_id", "arrival_ts"]).where(F.col("item_id").isNotNull()) \
        .select("user_id", "seq", "item_id", F.unix_micros("arrival_ts").alias("at_us"))
    at = rows.select("user_id", F.col("seq").alias("r_seq"), F.col("at_us").alias("r_us"))
    writes = rows.select("user_id", F.col("seq").alias("w_seq"), F.col("item_id").alias("w_item"),
                         F.col("at_us").alias("w_us"))
    pairs = interval_join(at, writes, ["user_id"], "r_us", "w_us", -(ttl_us - 1), 0) \
        .where(F.col("w_seq") <= F.col("r_seq"))
    live = pairs.groupBy("r_seq", "user_id").agg(F.sort_array(F.collect_set("w_item")).alias("live_items"))
    return live.select(F.col("r_seq").alias("seq"), "user_id", "live_items")


LIVE_ENTRIES_SQL = f"""
WITH r AS (SELECT seq, user_id, item_id, arrival_ts FROM {ONCE} WHERE item_id IS NOT NULL),
w AS (SELECT a.seq, a.user_id, b.item_id, arg_max(b.arrival_ts, b.seq) AS last_at, a.arrival_ts AS now
      FROM r a JOIN r b ON a.user_id = b.user_id AND b.seq <= a.seq GROUP BY a.seq, a.user_id, b.item_id, a.arrival_ts)
SELECT seq, user_id, list(item_id ORDER BY item_id) AS live_items FROM w
WHERE last_at > now - INTERVAL 3 SECOND GROUP BY seq, user_id
"""


def keyed_timers(spark: SparkSession, folder: str, delay_ms: int = 3000) -> DataFrame:
    """Per user, one firing per timer time set by a non-logout event and not cancelled by a logout."""
    df = read_table(spark, folder, "actions").select("user_id", "action", (F.col("ts_ms") + delay_ms).alias("fire_ms"))
    timers = df.where(F.col("action") != "logout").select("user_id", "fire_ms").distinct()
    cancels = df.where(F.col("action") == "logout").select("user_id", "fire_ms")
    return timers.join(cancels, ["user_id", "fire_ms"], "left_anti")


KEYED_TIMERS_SQL = """
SELECT DISTINCT user_id, ts_ms + 3000 AS fire_ms FROM actions WHERE action <> 'logout'
EXCEPT
SELECT user_id, ts_ms + 3000 FROM actions WHERE action = 'logout'
"""


def dedupe_redelivered_actions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id: its first arrival (least seq), columns unchanged."""
    df = read_table(spark, folder, "actions")
    first = df.groupBy("event_id").agg(F.min_by(F.struct(*df.columns), F.col("seq")).alias("r"))
    return first.select("r.*")


DEDUPE_REDELIVERED_ACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM actions)
WHERE rn = 1
"""


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: rows, rate per second, and min, max, median and 95th
    percentile of heartbeat readings (exact, linearly interpolated)."""
    df = actions(spark, folder, cols=["seq", "action", "apm", "arrival_ts"])
    apm = F.when((F.col("action") == "heartbeat"), F.col("apm"))
    out = df.groupBy(F.window("arrival_ts", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(apm).alias("min_apm"), F.max(apm).alias("max_apm"),
        F.percentile(apm, 0.5).alias("p50_apm"), F.percentile(apm, 0.95).alias("p95_apm"))
    return out.select("window_start", "rows", (F.col("rows") / 60.0).alias("rate_per_s"),
                      "min_apm", "max_apm", "p50_apm", "p95_apm")


STREAM_METRICS_SQL = f"""
SELECT date_trunc('minute', arrival_ts) AS window_start, count(*) AS rows, count(*) / 60.0 AS rate_per_s,
       min(apm) FILTER (WHERE action = 'heartbeat') AS min_apm, max(apm) FILTER (WHERE action = 'heartbeat') AS max_apm,
       quantile_cont(apm, 0.5) FILTER (WHERE action = 'heartbeat') AS p50_apm,
       quantile_cont(apm, 0.95) FILTER (WHERE action = 'heartbeat') AS p95_apm
FROM {ONCE} GROUP BY 1
"""


def observe_metrics(df: DataFrame, name: str = "event_metrics") -> DataFrame:
    """Pass events through unchanged while collecting row count and reading
    range as observed metrics of the query."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"), F.min("apm").alias("min_apm"),
                      F.max("apm").alias("max_apm"))
