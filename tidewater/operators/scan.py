"""Ordered computations per key that survive hot keys and global order.

Written naively, a running value or a previous-row lookup is a window
``partitionBy(key).orderBy(...)``: every row of a key lands in one task, and
with no key the whole table lands in one task.  Both fail when one account
holds a large share of the rows.

Here the order is cut into *buckets*: ranges of the leading order column, with
cut points taken from an approximate quantile sketch, so buckets hold about the
same number of rows whatever the distribution (outlier device clocks included).
Every computation then runs per (key, bucket), and a small per-bucket summary
carries what crosses bucket edges:

* :func:`prefix_scan` carries the aggregate of all earlier buckets of the key
  (sum, count, min, max; min and max also on structs, giving arg-min/arg-max
  with tie rules);
* :func:`neighbours` carries the last and first few rows of adjacent buckets, so
  each row can see the ``before`` rows preceding it and the ``after`` rows
  following it in the key's order.

Keys are carried as non-null surrogate columns (the value as text and a null
flag), so null keys form a group of their own and every join is a plain
equi-join on the partitioning columns.  :func:`prepare` shuffles the input
once by (key, bucket) -- removing redelivered copies in the same shuffle when
asked -- and any number of scans over that frame then add no shuffle of the
big input; the summaries have at most ``buckets`` rows per key, which bounds
anything broadcast.

Where most keys are small, :func:`by_key_size` keeps each of them in one piece,
which needs no summaries, and cuts only the large ones into buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B = "_scan_bucket"
_NULL_KEY = "\u0000"
#: Rows that one task should sort; tasks of some scans need close to 1 KB of memory a row.
TASK_ROWS = 500_000


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition, and 16 at least."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


@dataclass(frozen=True)
class Ordering:
    """Rows per ``keys`` in ``order``; ``bucket`` is monotone in ``order[0]``.

    ``staged`` marks an ordering made by :func:`prepare`: the frame already
    carries the key and bucket columns and is partitioned by them, so scans
    over it add no shuffle and keep those columns for the next scan.  ``tasks``
    is how many tasks share a large input.  ``whole`` marks a staged frame with
    all rows of a key in one task; it has no bucket and no added columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    bucket: Column
    staged: bool = False
    tasks: int | None = None
    whole: bool = False

    @property
    def key_cols(self) -> list[str]:
        return [] if self.whole else [c for i in range(len(self.keys)) for c in (f"_scan_k{i}", f"_scan_n{i}")]

    @property
    def part(self) -> list[str]:
        return [] if self.whole else [*self.key_cols, _B]


_POINTS: dict[tuple[str, int, int], list[int]] = {}
_POINTS_MAX = 256


def cut_points(df: DataFrame, column: str, buckets: int) -> list[int]:
    """About ``buckets`` quantile cut points of an integral column (one small job).

    Cut points only decide how rows spread over tasks, never what a query
    returns, so they are remembered per analysed plan within the session and
    a repeated query skips the sampling job.
    """
    sel = df.select(column)
    key = (column, sel._jdf.queryExecution().analyzed().semanticHash(), buckets)
    if key in _POINTS:
        return _POINTS[key]
    probs = [i / buckets for i in range(1, buckets)]
    points = sorted({int(p) for p in sel.approxQuantile(column, probs, 1.0 / (4 * buckets))})
    if len(_POINTS) >= _POINTS_MAX:
        _POINTS.pop(next(iter(_POINTS)))
    _POINTS[key] = points
    return points


def task_count(df: DataFrame, column: str) -> int | None:
    """How many tasks keep to ``TASK_ROWS`` rows each; None for a small input, which Spark deals out by itself.

    Spark joins shuffled partitions by their packed size, which says little about the
    memory that narrow rows need once they are unpacked.
    """
    return _tasks_for(df.select(column).count(), df)


def _tasks_for(rows: int, df: DataFrame) -> int | None:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-rows // TASK_ROWS)) if rows > 2 * TASK_ROWS else None


def dealt(df: DataFrame, order: Ordering, by: list[str]) -> DataFrame:
    """``df`` with rows that are equal in ``by`` in one task, by as many tasks as share the input of ``order``; a small one is left as it is.

    For rows that grow with the input: Spark would deal them to a fixed number of tasks.
    Keys that are whole stay where they are.
    """
    return df.repartition(order.tasks, *by) if order.tasks and by and not order.whole else df


def ordering(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str] | tuple[str, ...],
             buckets: int | None = None) -> Ordering:
    """An :class:`Ordering` whose buckets split ``order[0]`` at quantiles of ``df``."""
    buckets = buckets or default_buckets(df)
    points = cut_points(df, order[0], buckets)
    return Ordering(tuple(keys), tuple(order), bucket_of(F.col(order[0]), points))


def bucket_of(value: Column, points: list[int]) -> Column:
    """Number of cut points ``<= value``; all of them for a null.

    Up to 64 points are a balanced tree of comparisons.  More are cut into stretches: the
    place that the value would take among their first points picks one, and its place in
    there gives the rest.  So the generated code stays small enough to be compiled for any
    number of buckets.  Plain column expressions (no lambda) keep the bucket column safe to
    use on both sides of a self-join.
    """
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(points[mid - 1]), tree(lo, mid - 1)).otherwise(tree(mid, hi))

    if len(points) <= 64:
        return tree(0, len(points)).cast("int")

    def upto(sorted_points: Column) -> Column:
        # The points are stored less one, for a point is <= the value exactly if the number before it is less.
        return F.array_position(F.sort_array(F.array_append(sorted_points, value.cast("long"))), value.cast("long")) - 1

    size = math.isqrt(len(points)) + 1
    stretches = [[p - 1 for p in points[at:at + size]] for at in range(0, len(points), size)]
    stretch = F.greatest(upto(F.lit([s[0] for s in stretches]).cast("array<bigint>")) - 1, F.lit(0))
    within = upto(F.get(F.array(*[F.lit(s).cast("array<bigint>") for s in stretches]), stretch.cast("int")))
    return F.when(value.isNull(), len(points)).otherwise(stretch * size + within).cast("int")


def _stage(df: DataFrame, order: Ordering) -> DataFrame:
    """Add the surrogate key columns and the bucket (a staged frame has them)."""
    if order.staged:
        return df
    cols = []
    for i, k in enumerate(order.keys):
        cols.append(F.coalesce(F.col(k).cast("string"), F.lit(_NULL_KEY)).alias(f"_scan_k{i}"))
        cols.append(F.col(k).isNull().alias(f"_scan_n{i}"))
    return df.select("*", *cols, order.bucket.alias(_B))


def _unstage(df: DataFrame, order: Ordering) -> DataFrame:
    return df if order.staged else df.drop(*order.part)


@dataclass(frozen=True)
class KeySizes:
    """Which ``keys`` have too many rows for one task, as hashes, and ``points`` that cut the rows of those into buckets.

    Like all cut points they only decide how rows spread over tasks.
    """

    keys: tuple[str, ...]
    large: tuple[int, ...]
    points: tuple[int, ...]
    tasks: int | None

    def is_large(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.large)


def key_sizes(df: DataFrame, keys: list[str], column: str) -> KeySizes:
    """Find the keys that have more than a bucket's share of all rows, and cut points of ``column`` for them.

    A hundredth of what a task should sort is never too much for it, however many buckets there are.
    Measure a stored table: one derived from it would be computed for this alone.
    """
    rows = df.select(column).count()
    tasks = _tasks_for(rows, df)
    buckets = max(default_buckets(df), 4 * (tasks or 0))
    counts = df.groupBy(F.xxhash64(*keys).alias("key")).count()
    large = tuple(r.key for r in counts.where(F.col("count") > max(rows / buckets, TASK_ROWS / 100)).collect())
    sizes = KeySizes(tuple(keys), large, (), tasks)
    return replace(sizes, points=tuple(cut_points(df.where(sizes.is_large()), column, buckets))) if large else sizes


def prepare(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str] | tuple[str, ...],
            dedupe: bool = False, buckets: int | None = None, sizes: KeySizes | None = None,
            whole: bool = False) -> tuple[DataFrame, Ordering]:
    """Shuffle ``df`` once by (key, bucket) for any number of scans.

    With ``dedupe`` whole-row copies are removed in the same shuffle (copies
    share their key and bucket, so they meet in one partition); every column
    must then be groupable (no maps).  Returns the
    staged frame and its :class:`Ordering`; scans over it keep the staging
    columns, which a final ``select`` drops.  With ``sizes`` nothing is
    measured here.  ``whole`` shuffles by key alone, for keys that fit a task.
    """
    tasks = sizes.tasks if sizes else task_count(df, order[0])
    if whole:
        plain, staged, by = Ordering(tuple(keys), tuple(order), F.lit(0), whole=True), df, list(keys)
    else:
        plain = Ordering(tuple(keys), tuple(order), bucket_of(F.col(order[0]), list(sizes.points))) if sizes else \
            ordering(df, keys, order, buckets or max(default_buckets(df), 4 * (tasks or 0)))
        staged, by = _stage(df, plain), plain.part
    # A text key is its own surrogate, so it travels once; then rows and summaries need the same columns and share one shuffle.
    texts = {} if whole else {k: F.when(~F.col(f"_scan_n{i}"), F.col(f"_scan_k{i}")).alias(k) for i, k in enumerate(keys) if df.schema[k].dataType == T.StringType()}
    columns = [texts.get(c, F.col(c)) for c in staged.columns]
    staged = staged.drop(*texts)
    staged = staged.repartition(tasks, *by) if tasks else staged.repartition(*by)
    if dedupe:
        staged = staged.distinct()
    return staged.select(*columns), replace(plain, bucket=F.col(_B), staged=True, tasks=tasks)


def by_key_size(df: DataFrame, sizes: KeySizes, order: list[str], job: Callable[[DataFrame, Ordering], DataFrame],
                dedupe: bool = False) -> DataFrame:
    """All that ``job(staged, ordering)`` finds, for jobs that look at one key at a time.

    Small keys are shuffled once and stay whole, so scans over them add no summaries
    and no joins.  Only large keys are cut into buckets.
    """
    small = df.where(~sizes.is_large()) if sizes.large else df
    found = job(*prepare(small, sizes.keys, order, dedupe, sizes=sizes, whole=True))
    if not sizes.large:
        return found
    return found.unionByName(job(*prepare(df.where(sizes.is_large()), sizes.keys, order, dedupe, sizes=sizes)))


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` in sum, count, min, max over ``expr``."""

    kind: str
    expr: Column

    def local(self) -> Column:
        if self.kind == "count":
            return F.count(self.expr)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](self.expr)

    def merge(self, col: str) -> Column:
        return {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[self.kind](F.col(col))

    def combine(self, carry: Column, local: Column) -> Column:
        if self.kind in ("sum", "count"):
            return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
        if self.kind == "max":
            return F.greatest(carry, local)
        return F.least(carry, local)


def running_sum(expr) -> Running:
    return Running("sum", F.col(expr) if isinstance(expr, str) else expr)


def running_count(expr=None) -> Running:
    return Running("count", F.lit(1) if expr is None else (F.col(expr) if isinstance(expr, str) else expr))


def running_max(expr) -> Running:
    return Running("max", F.col(expr) if isinstance(expr, str) else expr)


def running_min(expr) -> Running:
    return Running("min", F.col(expr) if isinstance(expr, str) else expr)


def _join_carry(left: DataFrame, carry: DataFrame, order: Ordering) -> DataFrame:
    """Left join of the per-(key, bucket) carry onto the rows.

    The join columns are the (non-null) partitioning columns, so a staged frame
    is not shuffled again; without keys the carry has at most one row per bucket
    and is broadcast.
    """
    if not order.keys:
        carry = F.broadcast(carry)
    return left.join(carry, order.part, "left")


def prefix_scan(df: DataFrame, order: Ordering, values: dict[str, Running], inclusive: bool = True,
                backwards: bool = False) -> DataFrame:
    """Add one column per ``values`` entry: its running value per key in order.

    ``order.order`` must make rows of a key unique.  ``inclusive=False`` gives
    the value over strictly earlier rows (null, or 0 for counts, at a key's
    first row).  ``backwards`` runs from the last row to the first.
    """
    keys, part = order.key_cols, order.part
    columns, buckets = ([F.desc(c) for c in order.order], F.desc(_B)) if backwards else (order.order, _B)
    upto = 0 if inclusive else -1
    within = Window.partitionBy(*(order.keys if order.whole else part)).orderBy(*columns).rowsBetween(Window.unboundedPreceding, upto)
    if order.whole:
        return df.select("*", *[v.local().over(within).alias(n) for n, v in values.items()])
    staged = _stage(df, order)
    totals = staged.groupBy(*part).agg(*[v.local().alias(n) for n, v in values.items()])
    # Most keys have few rows in a bucket, so there are nearly as many totals as rows.
    totals = dealt(totals, order, keys)
    earlier = Window.partitionBy(*keys).orderBy(buckets).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[v.merge(n).over(earlier).alias(f"_carry_{n}") for n, v in values.items()])
    out = _join_carry(staged, carry, order)
    for n, v in values.items():
        out = out.withColumn(n, v.combine(F.col(f"_carry_{n}"), v.local().over(within)))
    return _unstage(out.drop(*[f"_carry_{n}" for n in values]), order)


def _last(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k) + 1, F.lit(1)), k)


def neighbours(df: DataFrame, order: Ordering, fields: list[str], before: int = 0, after: int = 0,
               prev_col: str = "_prev", next_col: str = "_next") -> DataFrame:
    """Attach the ``before`` preceding and ``after`` following rows of each row.

    ``prev_col`` is an array of structs (order columns, then ``fields``), oldest
    first, of up to ``before`` rows; ``next_col`` likewise, nearest first, of up
    to ``after`` rows.  Neighbours never cross keys.
    """
    keys, part = order.key_cols, order.part
    rec = F.struct(*[F.col(c) for c in order.order], *[F.col(c) for c in fields if c not in order.order])
    if order.whole:
        w = Window.partitionBy(*order.keys).orderBy(*order.order)
        sides = [(before, prev_col, -before, -1), (after, next_col, 1, after)]
        return df.select("*", *[F.collect_list(rec).over(w.rowsBetween(low, high)).alias(name) for n, name, low, high in sides if n])
    staged = _stage(df, order).withColumn("_rec", rec)
    w = Window.partitionBy(*part).orderBy(*order.order)
    staged = staged.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    if before:
        staged = staged.withColumn("_lp", F.collect_list("_rec").over(w.rowsBetween(-before, -1)))
    if after:
        staged = staged.withColumn("_ln", F.collect_list("_rec").over(w.rowsBetween(1, after)))

    edge = staged.groupBy(*part).agg(
        F.sort_array(F.collect_list(F.when(F.col("_pos") > F.col("_cnt") - before, F.col("_rec")))).alias("_tail"),
        F.sort_array(F.collect_list(F.when(F.col("_pos") <= after, F.col("_rec")))).alias("_head"),
    )
    edge = dealt(edge, order, keys)
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry_cols = [*part]
    if before:
        edge = edge.withColumn("_cp", _last(F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-before, -1))),
                                            before))
        carry_cols.append("_cp")
    if after:
        edge = edge.withColumn("_cn", F.slice(F.flatten(F.collect_list("_head").over(wb.rowsBetween(1, after))),
                                              1, after))
        carry_cols.append("_cn")
    out = _join_carry(staged, edge.select(*carry_cols), order)
    if before:
        out = out.withColumn(prev_col, _last(F.concat("_cp", "_lp"), before))
    if after:
        out = out.withColumn(next_col, F.slice(F.concat("_ln", "_cn"), 1, after))
    return _unstage(out.drop("_rec", "_pos", "_cnt", "_lp", "_ln", "_cp", "_cn"), order)
