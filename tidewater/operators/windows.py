"""Event-time and arrival-time windows: tumbling, sliding, session and count windows.

Time windows use Spark's ``window`` (half-open, epoch-aligned), which plans a
tumbling window as plain arithmetic and a sliding one as a bounded expansion
(``ceil(size / slide)`` copies per row) and runs unchanged on a stream with a
watermark.  Sessions and count windows need each row's place in its key's
order; they use :mod:`tidewater.operators.scan`, so a hot key is split into
buckets rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import KeySizes, Ordering, by_key_size, dealt, neighbours, prepare, prefix_scan, running_count, running_sum


def event_time(ms: str = "ts_ms") -> Column:
    """Epoch milliseconds as a UTC timestamp, keeping the milliseconds."""
    return F.timestamp_millis(F.col(ms))


def tumble(df: DataFrame, keys: list[str], ts: Column, size: str, aggs: list[Column]) -> DataFrame:
    """Tumbling windows per key; empty windows give no row."""
    out = df.groupBy(*keys, F.window(ts, size).alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in keys and c != "_w"])


def hop(df: DataFrame, keys: list[str], ts: Column, size: str, slide: str, aggs: list[Column]) -> DataFrame:
    """Sliding windows (``size`` first, then ``slide``); a row joins every window covering it."""
    out = df.groupBy(*keys, F.window(ts, size, slide).alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in keys and c != "_w"])


def session_numbers(df: DataFrame, keys: list[str], ts_ms: str, tie: str, gap_ms: int,
                    dedupe: bool = False, order: Ordering | None = None) -> DataFrame:
    """Add ``session_no``: sessions split where consecutive rows are more than ``gap_ms`` apart.

    A row starts a session when its predecessor in (``ts_ms``, ``tie``) order
    is missing or more than ``gap_ms`` earlier; the session number is the
    running count of starts.  Both steps run over one (key, bucket) shuffle;
    ``dedupe`` removes whole-row copies in that same shuffle.  A frame that is
    staged in (``ts_ms``, ``tie``) order comes with its ``order``.
    """
    staged, order = (df, order) if order else prepare(df, keys, [ts_ms, tie], dedupe=dedupe)
    with_prev = neighbours(staged, order, [], before=1)
    prev_ts = F.element_at(F.col("_prev"), -1)[ts_ms]
    flagged = with_prev.withColumn(
        "_start", F.when(F.size("_prev") == 0, 1).when(F.col(ts_ms) - prev_ts > gap_ms, 1).otherwise(0)
    ).drop("_prev")
    out = prefix_scan(flagged, order, {"session_no": running_sum("_start")})
    return dealt(out.drop("_start", *order.part), order, [*keys, "session_no"])


def sessions(df: DataFrame, keys: list[str], ts_ms: str, tie: str, gap_ms: int, aggs: list[Column],
             dedupe: bool = False, sizes: KeySizes | None = None) -> DataFrame:
    """One row per session with ``session_start_ms``, ``session_last_ms`` and ``aggs``.

    With the ``sizes`` of the keys, small ones are numbered and grouped in a single shuffle.
    """
    def found(rows: DataFrame, order: Ordering | None = None) -> DataFrame:
        numbered = session_numbers(rows, keys, ts_ms, tie, gap_ms, dedupe=dedupe, order=order)
        return numbered.groupBy(*keys, "session_no").agg(
            F.min(ts_ms).alias("session_start_ms"), F.max(ts_ms).alias("session_last_ms"), *aggs)

    return by_key_size(df, sizes, [ts_ms, tie], found, dedupe=dedupe) if sizes else found(df)


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str = "row_no",
                dedupe: bool = False) -> DataFrame:
    """``row_number()`` per key in ``order``, computed without one task per key."""
    staged, o = prepare(df, keys, order, dedupe=dedupe)
    return prefix_scan(staged, o, {name: running_count()}).drop(*o.part)


def count_windows(df: DataFrame, keys: list[str], order: list[str], n: int, dedupe: bool = False) -> DataFrame:
    """Add ``window_no``: every ``n`` consecutive rows of a key form one window."""
    staged, o = prepare(df, keys, order, dedupe=dedupe)
    numbered = prefix_scan(staged, o, {"_rn": running_count()}).drop(*o.part)
    return dealt(numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / n).cast("long") + 1).drop("_rn"), o, [*keys, "window_no"])


def window_apply(df: DataFrame, keys: list[str], ts: Column, size: str, fn, schema: str) -> DataFrame:
    """Hand each key's tumbling window, with its bounds, to ``fn(pdf) -> pdf``.

    The group handed over is one window of one key, so its size is bounded by
    the window length; ``window_start`` and ``window_end`` are columns of it.
    """
    staged = df.withColumn("_w", F.window(ts, size)).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")
    return staged.groupBy(*keys, "window_start").applyInPandas(fn, schema)
