"""Watermarks replayed over arrival order, and what they decide about late data.

A stream's watermark is "the greatest event time seen so far minus the disorder
bound", taken over all keys.  Replayed over a log in arrival (``seq``) order
this is a *global* running maximum; it is computed with the bucketed prefix
scan of :mod:`tidewater.operators.scan`, so no task ever holds the whole log.

Rows whose device clock runs more than ``future_ms`` ahead of their arrival are
treated as invalid: they neither move the watermark nor take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import ordering, prefix_scan, prepare, running_max, running_min

DAY_MS = 86_400_000


def valid_clock(ts_ms: str = "ts_ms", arrival: str = "arrival_ts", future_ms: int = DAY_MS) -> Column:
    """True when the event time is at most ``future_ms`` after arrival."""
    return F.col(ts_ms) - F.unix_millis(F.col(arrival)) <= future_ms


def max_seen(df: DataFrame, ts_ms: str = "ts_ms", order: str = "seq", name: str = "max_seen",
             inclusive: bool = False, dedupe: bool = False) -> DataFrame:
    """Add the greatest ``ts_ms`` over rows before (or up to) each row in ``order``.

    ``dedupe`` removes whole-row copies in the scan's own shuffle.
    """
    staged, o = prepare(df, [], [order], dedupe=dedupe)
    return prefix_scan(staged, o, {name: running_max(ts_ms)}, inclusive=inclusive).drop(*o.part)


def first_reaching(df: DataFrame, queries: DataFrame, value: str, query: str, pos: str, name: str) -> DataFrame:
    """For each query row, the least ``pos`` among ``df`` rows with ``value >= query``.

    A suffix minimum over value order, written as a prefix scan over negated
    values (markers sort before queries at equal values).  Null when no row
    reaches the query value.
    """
    markers = df.select((-F.col(value)).alias("_nv"), F.lit(0).alias("_k"), F.col(pos).alias("_p"),
                        F.lit(None).cast("long").alias("_qid"))
    asks = queries.select((-F.col(query)).alias("_nv"), F.lit(1).alias("_k"), F.lit(None).cast("long").alias("_p"),
                          F.col("_qid"))
    both = markers.unionByName(asks).withColumn("_tie", F.coalesce("_p", "_qid"))
    scanned = prefix_scan(both, ordering(both, [], ["_nv", "_k", "_tie"]), {name: running_min("_p")})
    return scanned.where(F.col("_k") == 1).select("_qid", name)


def classify_lateness(rows: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int,
                      ts_ms: str = "ts_ms", seen: str = "max_seen") -> DataFrame:
    """Tag each row against its tumbling window as the stream would have seen it.

    ``seen`` is the greatest event time before the row arrived.  A row is
    dropped once ``seen`` reaches window end + ``delay_ms`` + ``lateness_ms``;
    otherwise it is accepted, as a revision when ``seen`` had already reached
    window end + ``delay_ms`` (the window had fired).  Adds ``window_start_ms``,
    ``dropped`` and ``revision``.
    """
    start = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
    end = start + size_ms
    s = F.col(seen)
    return rows.withColumn("window_start_ms", start) \
        .withColumn("dropped", F.coalesce(s >= end + delay_ms + lateness_ms, F.lit(False))) \
        .withColumn("revision", F.coalesce(s >= end + delay_ms, F.lit(False)))
