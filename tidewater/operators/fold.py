"""Keyed folds: sequential per-key state machines run as a Spark job.

Some operators are defined one row at a time with state that cannot be merged
from parts (a batch that closes on a count or a deadline, one-to-one pairing,
an alert that arms and disarms).  They are written as a small class with
``start(key)``, ``step(row) -> rows`` and ``finish() -> rows``, and run by
:func:`keyed_fold`:

* rows are hash-partitioned by key and sorted within partitions by key and
  order, so each task streams its keys in order and never holds a whole group
  in memory (the sort spills to disk when it must);
* ``mapInPandas`` feeds Arrow batches; the state object lives across batch
  boundaries and is finished when the key changes.

The same classes run on streams through
:func:`tidewater.streaming.state.stream_fold`, which keeps each key's machine
in the state store between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


class KeyedStep:
    """Base class for a per-key state machine."""

    def start(self, key: tuple) -> None:
        self.key = key

    def step(self, row) -> list[tuple]:
        raise NotImplementedError

    def finish(self) -> list[tuple]:
        return []


def _fold_partition(factory: Callable[[], KeyedStep], keys: list[str], columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = None
        current = None
        out: list[tuple] = []
        for pdf in batches:
            key_values = pdf[keys].itertuples(index=False, name=None)
            for key, row in zip(key_values, pdf.itertuples(index=False)):
                if key != current:
                    if machine is not None:
                        out.extend(machine.finish())
                    machine = factory()
                    machine.start(key)
                    current = key
                out.extend(machine.step(row))
            if len(out) >= 10000:
                yield pd.DataFrame(out, columns=columns, dtype=object)
                out = []
        if machine is not None:
            out.extend(machine.finish())
        if out:
            yield pd.DataFrame(out, columns=columns, dtype=object)

    return run


def keyed_fold(df: DataFrame, keys: list[str], order: list[str], factory: Callable[[], KeyedStep],
               schema: str, columns: list[str] | None = None, partitioned: bool = False) -> DataFrame:
    """Run ``factory()`` machines over each key's rows in ``order``.

    ``schema`` is the DDL of the rows the machines emit; ``columns`` their names
    (taken from the schema when omitted).  ``partitioned`` says ``df`` is
    already hash-partitioned by ``keys``, so only the sort is added.
    """
    if columns is None:
        columns = [part.strip().split(" ")[0] for part in _split_ddl(schema)]
    spread = df if partitioned else df.repartition(*keys)
    ordered = spread.sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(_fold_partition(factory, keys, columns), schema)


def _split_ddl(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts
