"""Routing, rule tables, versioned rules and iteration.

Rules are trusted configuration written as Spark SQL expressions.  A rule table
is folded into one ``CASE`` expression (first match wins), so applying it is a
projection inside whole-stage code generation; no per-row interpreter runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import as_of


def route(df: DataFrame, routes: list[tuple[str, Column]], default: str, col: str = "route") -> DataFrame:
    """Tag each row with the first route whose condition holds, else ``default``."""
    expr = None
    for name, cond in routes:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(col, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def split_routes(tagged: DataFrame, names: list[str], col: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route name (each a filter of the same tagged input)."""
    return {n: tagged.where(F.col(col) == n) for n in names}


def apply_rule_table(df: DataFrame, rules: list[tuple[str, str, str]], out: str, dtype: str,
                     name_filter: str | None = None, match: str = "exact") -> DataFrame:
    """Apply ``(name, condition, result)`` rules; the first matching rule sets ``out``.

    Rules can be chosen by name: ``match`` is ``exact``, ``regex``, ``prefix``
    or ``suffix`` against ``name_filter``.  With no matching rule ``out`` is null.
    """
    import re

    def chosen(name: str) -> bool:
        if name_filter is None:
            return True
        return {
            "exact": name == name_filter,
            "regex": re.fullmatch(name_filter, name) is not None,
            "prefix": name.startswith(name_filter),
            "suffix": name.endswith(name_filter),
        }[match]

    expr = None
    for name, cond, result in rules:
        if not chosen(name):
            continue
        c, r = F.expr(cond), F.expr(result).cast(dtype)
        expr = F.when(c, r) if expr is None else expr.when(c, r)
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast(dtype))


def label_by_versioned_rule(df: DataFrame, rules: DataFrame, value: Column, at_ms: Column,
                            tie: str = "seq") -> DataFrame:
    """Label rows by the threshold rule most recently received at ``at_ms``.

    ``rules`` has ``version, received_ms, threshold, above_label, below_label``;
    a rule received later replaces the earlier one (ties by greater version).
    A value strictly above the threshold gets ``above_label``, otherwise
    ``below_label``; null value or no rule in force gives a null label.
    """
    facts = df.withColumn("_at", at_ms).withColumn("_value", value)
    found = as_of(facts, rules, [], F.col("_at"), F.col("received_ms"),
                  ["version", "threshold", "above_label", "below_label"], tie)
    r = F.col("_asof")
    label = F.when(F.col("_value").isNull() | r.isNull(), F.lit(None)) \
        .when(F.col("_value") > r["threshold"], r["above_label"]).otherwise(r["below_label"])
    return found.select(*df.columns, r["version"].alias("version"), label.alias("label"))


def iterate(seeds: DataFrame, step: str, keep: str, key: str, value: str = "value",
            max_rounds: int = 1000) -> DataFrame:
    """Feed values back through ``step`` while ``keep`` holds for the new value.

    Emits each seed as step 0 and every stepped value that passes ``keep``;
    the first failing value ends that seed's loop.  Runs as a recursive CTE,
    one shuffle-free round per step, bounded by ``max_rounds``.
    """
    spark = seeds.sparkSession
    spark.conf.set("spark.sql.cteRecursionLevelLimit", str(max_rounds))
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    name = f"_iterate_seed_{abs(hash((step, keep, key, value))) % 10**8}"
    seeds.select(key, value).createOrReplaceTempView(name)
    return spark.sql(f"""
        WITH RECURSIVE it({key}, step, {value}) AS (
          SELECT {key}, 0, {value} FROM {name}
          UNION ALL
          SELECT {key}, step, {value} FROM (
            SELECT {key}, step + 1 AS step, {step} AS {value} FROM it) WHERE {keep}
        )
        SELECT {key}, CAST(step AS INT) AS step, {value} FROM it""")
