"""Event pattern matching per key, as set-based Spark jobs.

Patterns run per key in event-time order (ties by ``seq``); overlapping matches
are all reported.  Conditions are boolean columns computed beforehand.  Each
pattern shape is reduced to running values and neighbour lookups
(:mod:`tidewater.operators.scan`) or to a bucketed interval self-join, so a hot
key is split across tasks:

* fixed sequences of adjacent rows look at the next few rows;
* "followed by" looks for the first later match with a reverse running minimum;
* loops over consecutive rows use run numbers from running counts;
* relaxed loops within a time bound are an interval self-join.

Patterns whose output is inherently quadratic (every sub-run of a run) produce
that output; it is the result, not an intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join
from tidewater.operators.scan import (
    Ordering,
    dealt,
    neighbours,
    prefix_scan,
    prepare,
    running_count,
    running_max,
    running_min,
    running_sum,
)


def streaks(df: DataFrame, keys: list[str], order: list[str], hit: Column, name: str = "streak",
            dedupe: bool = False) -> DataFrame:
    """Add ``name``: how many ``hit`` rows end at each row without a miss between."""
    staged, o = prepare(df.withColumn("_hit", hit), keys, order, dedupe=dedupe)
    counted = prefix_scan(staged, o, {"_pos": running_count()})
    last_miss = prefix_scan(counted, o, {"_miss": running_max(F.when(~F.col("_hit"), F.col("_pos")))})
    streak = F.when(F.col("_hit"), F.col("_pos") - F.coalesce(F.col("_miss"), F.lit(0))).otherwise(F.lit(0))
    return last_miss.withColumn(name, streak.cast("int")).drop("_hit", "_pos", "_miss", *o.part)


def step_flags(steps: list[Column]) -> Column:
    """Array of the step conditions' truth values (null counted as false)."""
    return F.array(*[F.coalesce(s, F.lit(False)) for s in steps])


def adjacent_sequence(df: DataFrame, keys: list[str], order: list[str], steps: list[Column],
                      fields: list[str], dedupe: bool = False) -> DataFrame:
    """Rows that start ``len(steps)`` adjacent rows meeting ``steps`` in order.

    Adds ``_next``: the following rows as structs of the order columns and
    ``fields``, nearest first.
    """
    staged, o = prepare(df.withColumn("_m", step_flags(steps)), keys, order, dedupe=dedupe)
    n = len(steps) - 1
    with_next = neighbours(staged, o, [*fields, "_m"], after=n, next_col="_next").drop(*o.part)
    ok = F.col("_m")[0] & (F.size("_next") == n)
    for i in range(1, n + 1):
        ok = ok & F.element_at("_next", i)["_m"][i]
    return with_next.where(ok)


def first_later(df: DataFrame, keys: list[str], ts: str, tie: str, target: Column, carry: list[str],
                name: str = "_later", order: Ordering | None = None) -> DataFrame:
    """Add ``name``: the first later row (in (ts, tie) order) where ``target`` holds.

    A running minimum over the key's rows taken from the last to the first; ``name`` is a
    struct of ``ts``, ``tie`` and ``carry`` columns, or null.  A frame that is staged in
    (ts, tie) order comes with its ``order`` and is not shuffled again.
    """
    staged, o = (df, order) if order else prepare(df, keys, [ts, tie])
    rec = F.when(target, F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"), *[F.col(c) for c in carry]))
    found = prefix_scan(staged, o, {name: running_min(rec)}, inclusive=False, backwards=True)
    return found if order else found.drop(*o.part)


def band_pairs(left: DataFrame, right: DataFrame, keys: list[str], ts: str, tie: str, within_ms: int,
               strict_after: bool = True) -> DataFrame:
    """Pairs of left and right rows of a key with right after left and
    ``right.ts - left.ts < within_ms``; columns are prefixed ``l_`` and ``r_``."""
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lp = left.select(*keys, *[F.col(c).alias("l_" + c) for c in lcols])
    rp = right.select(*keys, *[F.col(c).alias("r_" + c) for c in rcols])
    pairs = interval_join(lp, rp, keys, "l_" + ts, "r_" + ts, 0, within_ms - 1)
    after = (F.col("r_" + ts) > F.col("l_" + ts)) | (
        (F.col("r_" + ts) == F.col("l_" + ts)) & (F.col("r_" + tie) > F.col("l_" + tie) if strict_after
                                                  else F.col("r_" + tie) >= F.col("l_" + tie)))
    return pairs.where(after)


def run_numbers(df: DataFrame, keys: list[str], order: list[str], member: Column,
                dedupe: bool = False) -> DataFrame:
    """Add ``_run`` (count of non-members so far) and ``_pos`` (running row count).

    Consecutive member rows share ``_run``; their ``_pos`` values are consecutive.  The rows
    of a large input are dealt out by run, ready to be joined or grouped.
    """
    staged, o = prepare(df.withColumn("_member", member), keys, order, dedupe=dedupe)
    numbered = prefix_scan(staged, o, {"_run": running_sum(F.when(~F.col("_member"), 1).otherwise(0)),
                                       "_pos": running_count()}).drop(*o.part)
    return dealt(numbered, o, [*keys, "_run"])
