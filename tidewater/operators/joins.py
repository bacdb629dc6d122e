"""Stream joins and enrichment, written so a hot key does not become one task.

* Window joins equi-join on (key, window): a hot key is spread over windows.
* Interval joins add a time bucket to the equi-join key.  Each left row is
  copied to the buckets its interval can reach, each right row lives in one
  bucket, so every pair is found exactly once and no task compares a hot key's
  whole history.
* As-of lookups (a dimension version in force at a time) are a prefix scan
  over the union of facts and versions, so any number of versions works
  without broadcasting a table whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.scan import KeySizes, ordering, prefix_scan, prepare, running_max


def window_join(left: DataFrame, right: DataFrame, keys: list[str], window_col: str, how: str = "inner") -> DataFrame:
    """All pairs with equal keys in the same window (``window_col`` on both sides)."""
    return left.join(right, [*keys, window_col], how)


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ms: str, right_ms: str,
                  lower_ms: int, upper_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Pairs with equal keys and ``left + lower <= right <= left + upper`` (both inclusive).

    Columns other than ``keys`` must not collide between the sides.
    """
    bucket_ms = bucket_ms or max(1, upper_ms - lower_ms)
    lo = F.floor((F.col(left_ms) + lower_ms) / bucket_ms).cast("long")
    hi = F.floor((F.col(left_ms) + upper_ms) / bucket_ms).cast("long")
    lb = left.withColumn("_ib", F.explode(F.sequence(lo, hi)))
    rb = right.withColumn("_ib", F.floor(F.col(right_ms) / bucket_ms).cast("long"))
    cond = [lb[k] == rb[k] for k in keys] + [
        lb["_ib"] == rb["_ib"],
        rb[right_ms] >= lb[left_ms] + lower_ms,
        rb[right_ms] <= lb[left_ms] + upper_ms,
    ]
    joined = lb.join(rb, cond)
    cols = [lb[k].alias(k) for k in keys] + [lb[c] for c in left.columns if c not in keys] + \
        [rb[c] for c in right.columns if c not in keys]
    return joined.select(*cols)


def as_of(facts: DataFrame, versions: DataFrame, keys: list[str], fact_time: Column, version_time: Column,
          payload: list[str], tie: str, name: str = "_asof", sizes: KeySizes | None = None) -> DataFrame:
    """Attach to each fact the newest version with ``version_time <= fact_time``.

    Times must be integral (epoch ms or µs).  ``name`` is a struct of
    ``_vt`` (the version time) and ``payload``, null when no version is in
    force.  ``tie`` is a column that orders facts with equal time and key.

    With ``sizes`` all rows of a key meet in one task, by a single shuffle and without
    cut points.  That suits keys whose facts and versions stay few however large the tables.
    """
    vstruct = F.struct(version_time.cast("long").alias("_vt"), *[F.col(c) for c in payload])
    vtype = versions.select(vstruct.alias("v")).schema["v"].dataType
    fcols = [c for c in facts.columns if c not in keys]
    ftype = facts.select(F.struct(*fcols).alias("f")).schema["f"].dataType
    f = facts.select(*keys, fact_time.cast("long").alias("_t"), F.lit(1).alias("_k"), F.col(tie).cast("long").alias("_i"),
                     F.struct(*fcols).alias("_f"), F.lit(None).cast(vtype).alias("_v"))
    v = versions.select(*keys, version_time.cast("long").alias("_t"), F.lit(0).alias("_k"), F.lit(0).cast("long").alias("_i"),
                        F.lit(None).cast(ftype).alias("_f"), vstruct.alias("_v"))
    both = f.unionByName(v)
    by = ["_t", "_k", "_i"]
    staged, order = prepare(both, keys, by, sizes=sizes, whole=True) if sizes else (both, ordering(both, keys, by))
    scanned = prefix_scan(staged, order, {name: running_max("_v")})
    out = scanned.where(F.col("_k") == 1)
    return out.select(*keys, *[F.col(f"_f.{c}").alias(c) for c in fcols], F.col(name))


def null_struct(dtype: T.DataType) -> Column:
    return F.lit(None).cast(dtype)


def window_cogroup(left: DataFrame, right: DataFrame, keys: list[str], window_col: str, fn, schema: str) -> DataFrame:
    """Both sides' rows per key and window handed to ``fn(left_pdf, right_pdf) -> pdf``.

    A group is one window of one key on each side, so its size is bounded by
    the window length.
    """
    return left.groupBy(*keys, window_col).cogroup(right.groupBy(*keys, window_col)).applyInPandas(fn, schema)
