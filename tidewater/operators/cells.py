"""A versioned wide-column store kept as a cell table.

Cells are ``(rowkey, family, qualifier, version, value)`` rows.  Mutations are
applied per cell in ``seq`` order: a Put sets the value of its version
(replacing an earlier Put of that version); a Delete removes the cell's newest
live version at that moment, whatever version it names, and does nothing on an
empty cell.

Which version a Delete removes depends on every earlier mutation of the cell,
so this is a sequential fold per cell (:func:`tidewater.operators.fold.keyed_fold`):
cells are hash-partitioned and streamed in sorted order, and a task holds only
the live versions of the cell it is on.  Reads (newest values, version lists,
row scans and key lookups) are plain aggregates over the resulting table.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.fold import KeyedStep, keyed_fold

CELL = ["rowkey", "family", "qualifier"]
CELL_SCHEMA = "rowkey string, family string, qualifier string, version bigint, value string"


class CellMutations(KeyedStep):
    """Live versions of one cell: a sorted version list and a value map."""

    def start(self, key: tuple) -> None:
        self.key = key
        self.versions: list[int] = []
        self.values: dict[int, str] = {}

    def step(self, row) -> list[tuple]:
        if row.op == "Put":
            v = int(row.version)
            if v not in self.values:
                bisect.insort(self.versions, v)
            self.values[v] = row.value
        elif row.op == "Delete" and self.versions:
            newest = self.versions.pop()
            del self.values[newest]
        return []

    def finish(self) -> list[tuple]:
        return [(*self.key, v, self.values[v]) for v in self.versions]


def apply_cell_mutations(ops: DataFrame) -> DataFrame:
    """Live cells after applying ``ops`` (rowkey, family, qualifier, version, value, op, seq)."""
    staged = ops.select(*CELL, "seq", "op", "version", "value")
    return keyed_fold(staged, CELL, ["seq"], CellMutations, CELL_SCHEMA)


def newest_cells(cells: DataFrame) -> DataFrame:
    """Per cell, the value of its greatest live version."""
    return cells.groupBy(*CELL).agg(F.max_by("value", "version").alias("value"),
                                    F.max("version").alias("version"))


def cell_versions(cells: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest live versions of each cell, ranked 1..n by version descending."""
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    ranked = cells.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def wide_rows(cells: DataFrame, families: dict[str, list[str]]) -> DataFrame:
    """One row per row key, one struct per family of its newest values.

    A qualifier without a live version is null; a family without any live cell
    in the row is a null struct.
    """
    aggs = []
    for fam, quals in families.items():
        in_fam = F.col("family") == fam
        fields = [F.max_by(F.when(in_fam & (F.col("qualifier") == q), F.col("value")),
                           F.when(in_fam & (F.col("qualifier") == q), F.col("version"))).alias(q) for q in quals]
        aggs.append(F.when(F.count_if(in_fam) > 0, F.struct(*fields)).alias(fam))
    return cells.groupBy("rowkey").agg(*aggs)


def multi_get(keys: DataFrame, cells: DataFrame) -> DataFrame:
    """Per requested ``rowkey``: a ``family:qualifier`` map of newest values (empty when none)."""
    newest = newest_cells(cells)
    maps = newest.groupBy("rowkey").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value"))))
        .alias("cells"))
    joined = keys.join(maps, "rowkey", "left")
    return joined.select("rowkey", F.coalesce("cells", F.create_map().cast("map<string,string>")).alias("cells"))
