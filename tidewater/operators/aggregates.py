"""Keyed and global aggregates (counts, sums, running values, distinct values)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, prefix_scan, prepare


def group_aggregate(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """``groupBy(keys).agg(aggs)``: partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(*aggs)


def global_aggregate(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """One row of totals over all rows, even for empty input."""
    return df.agg(*aggs)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def salted_aggregate(df: DataFrame, keys: list[str], partials: dict[str, Column], finals: dict[str, Column],
                     salt_of: Column, salts: int = 32) -> DataFrame:
    """Two-stage aggregate that spreads a hot key over ``salts`` groups.

    Stage one aggregates per (keys, salt) with ``partials``; stage two merges the
    at most ``salts`` partial rows of each key with ``finals``, which refer to
    the partial columns by name.  ``salt_of`` must be deterministic (a hash of
    a row id), so a retried task puts every row in the same group again.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    stage1 = salted.groupBy(*keys, "_salt").agg(*[c.alias(n) for n, c in partials.items()])
    return stage1.groupBy(*keys).agg(*[c.alias(n) for n, c in finals.items()])


def running_values(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Running],
                   inclusive: bool = True, dedupe: bool = False) -> DataFrame:
    """Running aggregates per key in ``order`` (see :mod:`tidewater.operators.scan`);
    ``dedupe`` removes whole-row copies in the same shuffle."""
    staged, o = prepare(df, keys, order, dedupe=dedupe)
    return prefix_scan(staged, o, values, inclusive=inclusive).drop(*o.part)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as ``max_by`` over a struct."""
    rec = F.struct(*[F.col(c) for c in cols])
    ordkey = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(*keys).agg(F.max_by(rec, ordkey).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols if c not in keys])


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """``row_number() <= n`` per key; ``order`` must break every tie.

    Spark plans this with a per-partition group limit before the shuffle, so
    each task sends at most ``n`` rows per key.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
