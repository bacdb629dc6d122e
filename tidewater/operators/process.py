"""User logic per key with state, event-time timers and tagged outputs.

A :class:`KeyedProcessor` sees one key's rows in event-time order through a
:class:`Context` holding its state, timers and outputs.  In a batch run a timer
fires when a later row of the key reaches its time, and every timer still set
fires at the end of input (the watermark reaches infinity).  Two inputs are
handled by unioning them with a ``side`` column first.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame

from tidewater.operators.fold import KeyedStep, keyed_fold


class Context:
    def __init__(self, key: tuple):
        self.key = key
        self.state: dict = {}
        self._timers: list[int] = []
        self._live: set[int] = set()
        self.out: list[tuple] = []

    def register_timer(self, at: int) -> None:
        if at not in self._live:
            self._live.add(at)
            heapq.heappush(self._timers, at)

    def delete_timer(self, at: int) -> None:
        self._live.discard(at)

    def emit(self, *values) -> None:
        self.out.append(values)

    def due(self, upto: float):
        while self._timers and self._timers[0] <= upto:
            at = heapq.heappop(self._timers)
            if at in self._live:
                self._live.discard(at)
                yield at


class KeyedProcessor:
    """Override ``process`` and ``on_timer``; ``time_of(row)`` gives event time."""

    def time_of(self, row) -> int:
        return int(row.ts_ms)

    def process(self, row, ctx: Context) -> None:
        raise NotImplementedError

    def on_timer(self, at: int, ctx: Context) -> None:
        pass


def keyed_process(df: DataFrame, keys: list[str], order: list[str], processor: type[KeyedProcessor],
                  schema: str) -> DataFrame:
    """Run ``processor`` over each key's rows in ``order`` (event time first)."""

    class Step(KeyedStep):
        def start(self, key):
            self.proc = processor()
            self.ctx = Context(key)

        def _flush(self):
            out, self.ctx.out = self.ctx.out, []
            return out

        def step(self, row):
            now = self.proc.time_of(row)
            for at in self.ctx.due(now):
                self.proc.on_timer(at, self.ctx)
            self.proc.process(row, self.ctx)
            return self._flush()

        def finish(self):
            for at in self.ctx.due(float("inf")):
                self.proc.on_timer(at, self.ctx)
            return self._flush()

    return keyed_fold(df, keys, order, Step, schema)
