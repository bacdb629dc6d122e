"""Count-or-deadline batches per key, split across tasks for hot keys.

A key's rows, in arrival order, are cut into batches: a batch closes when it
reaches ``size`` rows, or when a row arrives at or after its deadline (the
first row's arrival plus ``wait``); at the end an open batch closes by
deadline.  Run as a fold, a hot key is one long task.

The state is forgotten quickly: an open batch entering a stretch of rows is
resolved by the stretch's first ``size - 1`` rows, after which the stretch
continues from a fresh start.  So each (key, bucket) chunk is simulated from a
fresh start at each of its first ``size`` rows, independently and in parallel;
a per-key chain over the small chunk summary (at most a few rows per chunk)
then decides which start applies to each chunk and which batches cross chunk
edges.  Arrival times are assumed not to decrease along the order, as arrival
positions do.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.fold import KeyedStep, keyed_fold
from tidewater.operators.scan import _B, prepare
from tidewater.session import ensure_checkpoint_dir

def _simulate(seqs: list[int], ats: list[int], start: int, size: int, wait: int):
    """Fresh run from ``start``: closed batches and the batch left open."""
    done, cur, first = [], [], None
    for s, t in zip(seqs[start:], ats[start:]):
        if cur and t >= first + wait:
            done.append((cur, "timeout"))
            cur = []
        if not cur:
            first = t
        cur.append(s)
        if len(cur) == size:
            done.append((cur, "count"))
            cur = []
    return done, cur, first


class _ChunkRuns(KeyedStep):
    """Collect one (key, bucket) chunk, then simulate it from each fresh start."""

    size = 3
    wait = 5_000_000

    def start(self, key):
        self.key = key
        self.rows: list[tuple[int, int]] = []
        self.user = None
        self.bucket = None

    def step(self, row):
        self.user, self.bucket = row.key, int(row.bucket)
        self.rows.append((int(row.seq), int(row.at)))
        return []

    def finish(self):
        seqs, ats = [r[0] for r in self.rows], [r[1] for r in self.rows]
        recs = [(self.user, self.bucket, -1, "head", None, seqs[:self.size], ats[:self.size], len(seqs))]
        for begin in range(min(self.size, len(seqs) + 1)):
            done, cur, first = _simulate(seqs, ats, begin, self.size, self.wait)
            recs += [(self.user, self.bucket, begin, how, None, batch, None, None) for batch, how in done]
            recs.append((self.user, self.bucket, begin, "open", first, cur, None, None))
        return recs


class _Chain(KeyedStep):
    """Walk one key's chunk summaries in bucket order and pick each chunk's start."""

    size = 3
    wait = 5_000_000

    def start(self, key):
        self.key = key
        self.parts: dict[int, dict] = {}

    def step(self, row):
        part = self.parts.setdefault(int(row.bucket), {"open": {}})
        if row.kind == "head":
            part["head"] = (list(row.seqs), list(row.ats), int(row.n))
        else:
            first = None if row.first_at is None or pd.isna(row.first_at) else int(row.first_at)
            part["open"][int(row.start)] = ([int(x) for x in row.seqs], first)
        return []

    def finish(self):
        user = self.key[0]
        out, cur, first = [], [], None
        for bucket in sorted(self.parts):
            hseqs, hats, n = self.parts[bucket]["head"]
            i = 0
            while cur and i < n:
                if int(hats[i]) >= first + self.wait:
                    out.append((user, cur[0], len(cur), list(cur), "timeout", None, None))
                    cur = []
                    break
                cur.append(int(hseqs[i]))
                i += 1
                if len(cur) == self.size:
                    out.append((user, cur[0], len(cur), list(cur), "count", None, None))
                    cur = []
                    break
            if cur:
                continue
            out.append((user, None, None, None, "chosen", bucket, i))
            cur, first = self.parts[bucket]["open"][i]
        if cur:
            out.append((user, cur[0], len(cur), list(cur), "timeout", None, None))
        return out


CHUNK = "key string, bucket int, start int, kind string, first_at bigint, seqs array<bigint>, ats array<bigint>, n int"
CHAIN = "key string, first_seq bigint, rows int, seqs array<bigint>, closed_by string, bucket int, start int"


def count_or_timeout_batches(df: DataFrame, key: str = "user_id", size: int = 3, wait: int = 5_000_000,
                             at: str = "at") -> DataFrame:
    """Batches of ``df`` (string ``key``, ``seq``, ``at``) closed by count or deadline.

    Whole-row copies are removed in the same shuffle that splits each key into
    chunks; a chunk is at most one bucket of one key.  Both passes stream
    through sorted partitions (no Python call per group).
    """
    rows = df.select(F.col(key).cast("string").alias("key"), "seq", F.col(at).alias("at"))
    staged, order = prepare(rows, ["key"], ["seq"], dedupe=True)
    staged = staged.withColumnRenamed(_B, "bucket")

    class Runs(_ChunkRuns):
        pass

    class Chain(_Chain):
        pass

    Runs.size = Chain.size = size
    Runs.wait = Chain.wait = wait
    part = [*order.key_cols, "bucket"]
    chunks = keyed_fold(staged, part, ["seq"], Runs, CHUNK, partitioned=True)
    # The chunk runs feed both the chain and the final batches; a reliable
    # checkpoint on the shared folder keeps them from being simulated twice.
    ensure_checkpoint_dir(df.sparkSession)
    chunks = chunks.checkpoint()
    summary = chunks.where(F.col("kind").isin("head", "open"))
    chain = keyed_fold(summary, ["key"], ["bucket", "start"], Chain, CHAIN)
    edges = chain.where(F.col("closed_by") != "chosen").select("key", "first_seq", "rows", "seqs", "closed_by")
    picks = chain.where(F.col("closed_by") == "chosen").select(
        "key", "bucket", "start")
    inner = chunks.where(F.col("kind").isin("count", "timeout")).join(picks, ["key", "bucket", "start"]) \
        .select("key", F.element_at("seqs", 1).alias("first_seq"), F.size("seqs").alias("rows"), "seqs",
                F.col("kind").alias("closed_by"))
    return inner.unionByName(edges).withColumnRenamed("key", key)
