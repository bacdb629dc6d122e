"""Event patterns given as a list of steps, matched per key in time order.

A :class:`Step` has a condition, how often it may take a row, whether it is greedy, how
closely its rows follow the row before, and a condition that stops it.  Spark evaluates
the conditions as columns; an automaton then reads only their truth values.  Its partial
matches are linked lists with common beginnings, so those that start alike share them.

With a time limit, rows are dealt out by key and stretch of time: a match starts in one
stretch and ends in it or the next, so a busy key is matched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: How a row that a step takes follows the row taken before: directly; as the first that fits; or as any that fits.
NEXT, FIRST, ANY = "next", "first", "any"
ROWS_OUT = 5000


@dataclass(frozen=True)
class Step:
    """One step of a pattern.

    ``when`` and ``stop`` are SQL conditions (null counts as false).  The step takes
    ``least`` to ``most`` rows (``None``: any number; a ``least`` of 0 makes it optional).
    Its first row follows the step before as ``follows`` says, each further one its own
    last row as ``repeats`` says.  It takes no row that meets ``stop`` and none after that.
    If ``greedy``, a row that it can still take goes to no later step, nor is it left out.
    """

    name: str
    when: str
    least: int = 1
    most: int | None = 1
    greedy: bool = False
    follows: str = NEXT
    repeats: str = NEXT
    stop: str | None = None


class Automaton:
    """Partial matches of one stretch of rows; ``read`` takes a row and returns the matches that it completes."""

    def __init__(self, steps: list[Step], within: int | None):
        self.steps, self.within, self.partial = steps, within, []
        last = len(steps)
        #: The steps that may come after each one: up to the first that is not optional.
        self.after = [[] for _ in range(last + 1)]
        for i in range(last + 1):
            for j in range(i, last):
                self.after[i].append(j)
                if steps[j].least:
                    break
        self.may_end = [all(s.least == 0 for s in steps[i + 1:]) for i in range(last)]

    def _taken(self, i: int, count: int, start: int, time: int, row: int, before: tuple | None) -> tuple[tuple, bool]:
        """The partial match once step ``i`` has taken ``row`` as its ``count``-th, and whether it is a match already."""
        step = self.steps[i]
        more = step.most is None or count < step.most
        ways = ({i} if more else set()) | (set(self.after[i + 1]) if count >= step.least else set())
        whole = count >= step.least and self.may_end[i]
        waits = whole and more and step.greedy
        return (i, count, frozenset(ways), start, waits, (i, row, time, before)), whole and not waits

    def read(self, time: int, row: int, fits: int, stops: int, may_start: bool) -> list[tuple]:
        kept, found = [], []

        def take(i: int, count: int, start: int, before: tuple | None) -> None:
            partial, whole = self._taken(i, count, start, time, row, before)
            if partial[2]:
                kept.append(partial)
            if whole:
                found.append(partial[5])

        for partial in self.partial:
            i, count, ways, start, waits, taken = partial
            if self.within is None or time - start < self.within:
                again = i in ways and fits >> i & 1
                for j in [i] if again and self.steps[i].greedy else ways:
                    if fits >> j & 1:
                        take(j, count + 1 if j == i else 1, start, taken)
                if again and self.steps[i].greedy:
                    continue
                open_ = frozenset(j for j in ways if not (j == i and stops >> i & 1) and self._passes(j, self.steps[j].repeats if j == i else self.steps[j].follows, fits))
                if open_ and (not waits or i in open_):
                    kept.append(partial if open_ == ways else (i, count, open_, start, waits, taken))
                    continue
                if open_:
                    kept.append((i, count, open_, start, False, taken))
            if waits:
                found.append(taken)
        if may_start:
            for j in self.after[0]:
                if fits >> j & 1:
                    take(j, 1, time, None)
        self.partial = kept
        return found

    @staticmethod
    def _passes(j: int, how: str, fits: int) -> bool:
        """Whether step ``j`` can still take a later row once this one was left out."""
        return how == ANY or how == FIRST and not fits >> j & 1

    def end(self) -> list[tuple]:
        """The matches of greedy last steps that no further row has extended."""
        found, self.partial = [p[5] for p in self.partial if p[4]], []
        return found


def _matched(steps: list[Step], within: int | None, key_type: pa.DataType):
    names = [s.name for s in steps]
    schema = pa.schema([("key", key_type), ("start_ms", pa.int64()), ("end_ms", pa.int64()), ("rows", pa.map_(pa.string(), pa.list_(pa.int64())))])

    def match(key, taken: tuple) -> dict:
        rows, end = {}, taken[2]
        while taken:
            i, row, time, taken = taken
            rows.setdefault(names[i], []).append(row)
        return {"key": key, "start_ms": time, "end_ms": end, "rows": [(name, found[::-1]) for name, found in reversed(rows.items())]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, group, out = Automaton(steps, within), None, []
        for batch in batches:
            for key, part, time, row, fits, stops, may_start in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (key, part):
                    if group:
                        out += [match(group[0], m) for m in automaton.end()]
                    group = (key, part)
                if fits or automaton.partial:
                    out += [match(key, m) for m in automaton.read(time, row, fits, stops, may_start)]
                if len(out) >= ROWS_OUT:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        if group:
            out += [match(group[0], m) for m in automaton.end()]
        yield pa.RecordBatch.from_pylist(out, schema)

    return run


def match_steps(df: DataFrame, key: str, time: str, row: str, steps: list[Step], within: int | None = None) -> DataFrame:
    """All matches of ``steps`` among the rows of each ``key``, ordered by ``time`` and then ``row`` (both whole numbers, ``row`` unique).

    Every row can start a match; matches may overlap.  With ``within`` a match's last row
    comes less than that after its first.  Returns ``key``, ``start_ms`` and ``end_ms``, the
    times of the first and last row, and ``rows``: by step name, the ``row`` numbers it took.
    A null key is a key of its own; rows without ``time`` or ``row`` are left out.
    """
    def truths(conditions: list[str | None]):
        bits = [F.when(F.expr(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions) if c]
        return sum(bits, F.lit(0)).cast("long")

    fits = truths([f"({s.when}) and not coalesce({s.stop}, false)" if s.stop else s.when for s in steps])
    own = F.floor(F.col(time) / within).cast("long") if within else F.lit(0).cast("long")
    slim = df.where(F.col(time).isNotNull() & F.col(row).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).cast("long").alias("time"), F.col(row).cast("long").alias("row"), fits.alias("fits"), truths([s.stop for s in steps]).alias("stops"), own.alias("own"))
    stretches = F.array(F.col("own"), F.col("own") - 1) if within else F.array("own")
    dealt = slim.withColumn("part", F.explode(stretches)).select("key", "part", "time", "row", "fits", "stops", (F.col("own") == F.col("part")).alias("may_start"))
    ordered = dealt.repartition("key", "part").sortWithinPartitions("key", "part", "time", "row")
    kind = df.schema[key].dataType
    return ordered.mapInArrow(_matched(steps, within, to_arrow_type(kind)), f"key {kind.simpleString()}, start_ms long, end_ms long, rows map<string, array<long>>") \
        .withColumnRenamed("key", key)
