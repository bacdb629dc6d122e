"""User functions run as Spark jobs: accumulators, mapped functions with
one-time setup, and concurrent lookups.

User code is plain Python over pandas batches, called through Arrow
(``mapInPandas`` / ``applyInPandas``); Spark still partitions and shuffles the
work.  Built-in column expressions are preferred wherever they can say the
same thing; these are for logic they cannot.
"""

from __future__ import annotations

import concurrent.futures as cf
import pickle
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Accumulator:
    """``create() -> acc``, ``add(acc, row) -> acc``, ``merge(a, b) -> acc``, ``result(acc) -> tuple``."""

    create: Callable
    add: Callable
    merge: Callable
    result: Callable


def custom_aggregate(df: DataFrame, keys: list[str], acc: Accumulator, schema: str, held_keys: int = 100_000) -> DataFrame:
    """Per-key aggregation with a user accumulator, combined on the map side.

    Each task folds its rows into one accumulator per key (``mapInPandas``);
    only those partial accumulators are shuffled, so a hot key sends one small
    record per task.  A task that meets more than ``held_keys`` keys passes its
    accumulators on and starts anew, so its memory does not grow with the number of
    keys.  ``applyInPandas`` then merges the partials of each key
    and emits ``keys + result`` rows matching ``schema``.
    """
    cols = df.columns

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def partials() -> pd.DataFrame:
            return pd.DataFrame([(*k, pickle.dumps(a)) for k, a in state.items()], columns=[*keys, "_acc"], dtype=object)

        state: dict = {}
        for pdf in batches:
            for row in pdf[cols].itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                if k not in state and len(state) >= held_keys:
                    yield partials()
                    state.clear()
                state[k] = acc.add(state.get(k, acc.create()), row)
        if state:
            yield partials()

    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    partials = df.mapInPandas(partial, f"{key_schema}, _acc binary")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        total = acc.create()
        for blob in pdf["_acc"]:
            total = acc.merge(total, pickle.loads(blob))
        key = [pdf[c].iloc[0] for c in keys]
        return pd.DataFrame([(*key, *acc.result(total))], dtype=object)

    return partials.groupBy(*keys).applyInPandas(final, schema)


def map_with_setup(df: DataFrame, setup: Callable[[], object], fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every batch; ``setup()`` runs once per task.

    ``fn`` may return any number of rows per input row (a flat map).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for pdf in batches:
            yield fn(resource, pdf)

    return df.mapInPandas(run, schema)


def enrich_async(df: DataFrame, lookup: Callable, key: str, schema: str, capacity: int = 100,
                 timeout_s: float = 60.0, ordered: bool = True) -> DataFrame:
    """Per-row lookups with at most ``capacity`` calls in flight per task.

    ``lookup(value) -> result`` is called for ``key`` of every row; a call that
    fails, or runs for longer than ``timeout_s`` from its own start, gives a null
    result.  With ``ordered`` results leave in input order, otherwise in completion
    order (a column such as ``seq`` carries the order downstream).  Output rows are
    the input columns plus ``result``.
    """
    cols = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values, results, finished = pdf[key].tolist(), [None] * len(pdf), []
            running: dict[cf.Future, tuple[int, float]] = {}
            pool, todo = cf.ThreadPoolExecutor(max_workers=capacity), iter(range(len(values)))
            stuck = 0
            try:
                while len(finished) < len(values):
                    while len(running) < capacity and (i := next(todo, None)) is not None:
                        running[pool.submit(lookup, values[i])] = i, time.monotonic()
                    first = min(at for _, at in running.values())
                    done, _ = cf.wait(running, timeout=max(0.0, first + timeout_s - time.monotonic()), return_when=cf.FIRST_COMPLETED)
                    for f in done:
                        i, _ = running.pop(f)
                        results[i] = f.result() if f.exception() is None else None
                        finished.append(i)
                    for f in [f for f, (_, at) in running.items() if at + timeout_s <= time.monotonic()]:
                        finished.append(running.pop(f)[0])
                        stuck += 1
                    if stuck >= capacity:
                        # Calls that never return hold their threads, so the next ones get new threads.
                        pool.shutdown(wait=False, cancel_futures=False)
                        pool, stuck = cf.ThreadPoolExecutor(max_workers=capacity), 0
            finally:
                pool.shutdown(wait=False, cancel_futures=True)
            out = pdf.copy() if ordered else pdf.iloc[finished].copy()
            out["result"] = results if ordered else [results[i] for i in finished]
            yield out[[*cols, "result"]]

    return df.mapInPandas(run, schema)


def sum_count_mean() -> Accumulator:
    """An accumulator of (count, sum) of a non-null ``amount`` giving count and mean."""
    def add(a, row):
        v = row.amount
        return a if v is None or v != v else (a[0] + 1, a[1] + float(v))

    return Accumulator(
        create=lambda: (0, 0.0),
        add=add,
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda a: (a[0], a[1] / a[0] if a[0] else None),
    )
