"""Keyed state machines on a stream.

The :class:`tidewater.operators.fold.KeyedStep` classes that run as keyed folds
in batch run here per micro-batch through ``applyInPandasWithState``: each
key's machine is kept, pickled, in the query's state store between batches, and
the rows a batch brings for the key are stepped through it in order.  State
lives in the checkpoint, so a restarted query continues where it stopped.
A machine's ``finish`` (the end of input in batch) is not called on a stream,
which has no end; open batches or pending rows stay in state.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.fold import KeyedStep, _split_ddl


def stream_fold(df: DataFrame, keys: list[str], order: list[str], factory: Callable[[], KeyedStep],
                schema: str) -> DataFrame:
    """Run ``factory()`` machines over each key's rows of a stream (append mode)."""
    columns = [part.strip().split(" ")[0] for part in _split_ddl(schema)]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            machine = pickle.loads(state.get[0])
        else:
            machine = factory()
            machine.start(tuple(key))
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        out = []
        for row in rows.itertuples(index=False):
            out.extend(machine.step(row))
        state.update((pickle.dumps(machine),))
        if out:
            yield pd.DataFrame(out, columns=columns, dtype=object)

    return df.groupBy(*keys).applyInPandasWithState(
        run, schema, "machine binary", "append", GroupStateTimeout.NoTimeout)


class RetractTotals(KeyedStep):
    """Per key, running count and sum of ``amount``; each row withdraws the
    previous totals and adds the new ones (a retract log)."""

    def start(self, key):
        self.key = key
        self.n = 0
        self.total = None

    def step(self, row):
        out = []
        if self.n:
            out.append((self.key[0], int(row.seq), False, self.n, self.total))
        amount = row.amount
        self.n += 1
        base = self.total if self.total is not None else Decimal(0)
        self.total = base + (amount if amount is not None else Decimal(0))
        out.append((self.key[0], int(row.seq), True, self.n, self.total))
        return out


RETRACT_SCHEMA = "user_id string, seq bigint, flag boolean, recharges bigint, total_amount decimal(22,2)"


def retract_stream(recharges: DataFrame) -> DataFrame:
    """Retract log of per-user recharge totals from a stream of recharge rows."""
    return stream_fold(recharges.select("user_id", "seq", "amount"), ["user_id"], ["seq"], RetractTotals,
                       RETRACT_SCHEMA)
