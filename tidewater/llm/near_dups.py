"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's set holds its distinct runs of five words.  The hash space is cut
into buckets; a bucket's register keeps the smallest hash in it as a count of
leading zeros and some mantissa bits.  Documents that agree in every register of
a band are candidates.  Within a group of candidates the share of equal
registers, less the share that agrees by chance, estimates the Jaccard
similarity; pairs that may reach the threshold are then confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, blocks, byte_sums, mix, span_hashes, word_spans
from tidewater.llm.components import components
from tidewater.llm.tables import saved

SHINGLE = 5
BANDS, ROWS = 50, 7
MANTISSA = 26
#: Most documents, and most shingles, of a group that one task compares at once.
GROUP_DOCS, GROUP_SHINGLES = 2000, 3_000_000


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ``A`` to ``Z`` are lower-cased.  A text of fewer words is one shingle, a text
    without words or a null has none.
    """
    for _, data, offsets in blocks(column):
        start, end, row = word_spans(data, offsets)
        words = span_hashes(byte_sums(LOWER[data]), start, end)
        counts = np.bincount(row, minlength=len(offsets) - 1)
        first = np.cumsum(counts) - counts
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(joined)]
        joined = mix(joined)
        for i, n in zip(first.tolist(), counts.tolist()):
            if n >= width:
                yield np.unique(joined[i:i + n - width + 1])
            elif n:
                whole = np.uint64(n)
                for w in words[i:i + n]:
                    whole = mix(np.array([whole]) * np.uint64(0x9E3779B97F4A7C15) + w)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray, buckets: int = BANDS * ROWS, mantissa: int = MANTISSA) -> np.ndarray:
    """One register for each bucket: leading zeros and ``mantissa`` bits of its smallest hash, or 0 if it has none."""
    out = np.zeros(buckets, np.uint32)
    scaled = (shingles >> np.uint64(16)) * np.uint64(buckets)
    bucket = (scaled >> np.uint64(48)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (scaled[first] & np.uint64((1 << 48) - 1)) + np.uint64(1)
    # A float keeps the position of the highest bit and the bits after it, as the register does.
    bits = rest.astype(np.float64).view(np.uint64) - np.uint64(1023 << 52)
    out[bucket[first]] = (bits >> np.uint64(52 - mantissa)).astype(np.uint32) + 1
    return out


@lru_cache(maxsize=2)
def _lenders(buckets: int) -> np.ndarray:
    """For each bucket, all buckets in an order of its own."""
    return np.argsort(np.random.default_rng(buckets).random((buckets, buckets)), axis=1)


def filled(sketch: np.ndarray) -> np.ndarray:
    """``sketch`` with each empty register lent by the first filled bucket in that register's order.

    Small sets leave most registers empty.  Without loans, two of them could agree in a
    band by the one shingle that both have in it.
    """
    has = sketch > 0
    if has.all() or not has.any():
        return sketch
    order = _lenders(len(sketch))[~has]
    out = sketch.copy()
    out[~has] = sketch[order[np.arange(len(order)), np.argmax(has[order], axis=1)]]
    return out


def band_keys(sketch: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A 64-bit key for each band of the filled sketch."""
    sketch = filled(sketch)
    rows = sketch.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, keys = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            low.append(np.add.reduce(s))
            high.append(np.add.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D))))
            keys.append(band_keys(registers(s)) if len(s) else s)
        ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
        flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()),
            pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "n_shingles", "low", "high", "bands"])


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it is connected with."""
    label = np.full(len(near), -1)
    for i in range(len(near)):
        if label[i] < 0:
            label[i], todo = i, [i]
            while todo:
                found = np.flatnonzero(near[todo].any(axis=0) & (label < 0))
                label[found], todo = i, found.tolist()
    return label


def may_be_near(sketches: np.ndarray, sizes: np.ndarray, threshold: float, mantissa: int = MANTISSA) -> np.ndarray:
    """Pairs of sketches whose similarity may reach ``threshold``.

    The estimate is the share of equal registers among those filled in either
    sketch, less the share of unequal hashes whose registers agree by chance.
    Pairs within five standard errors below the threshold stay.
    """
    n = len(sketches)
    out = np.zeros((n, n), dtype=bool)
    chance = 2.0 ** -mantissa / 3
    for i in range(n):
        own, rest = sketches[i], sketches[i:]
        equal = ((rest == own) & (own > 0)).sum(axis=1)
        filled = ((rest > 0) | (own > 0)).sum(axis=1)
        estimate = (equal / filled - chance) / (1 - chance)
        smaller, larger = np.minimum(sizes[i:], sizes[i]), np.maximum(sizes[i:], sizes[i])
        out[i, i:] = (estimate >= threshold - 5 * np.sqrt(threshold * (1 - threshold) / filled)) & (smaller >= threshold * larger)
    return out | out.T


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """The exact number of shingles that each pair of sets shares."""
    sizes = [len(s) for s in sets]
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = times > 1
    row, column = row[kept[column]], (np.cumsum(kept) - 1)[column[kept[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.diag(np.array(sizes, np.float32) * 0)
    for at in range(0, int(kept.sum()), columns):
        i, j = np.searchsorted(column, [at, at + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[row[i:j], column[i:j] - at] = 1
        total += has @ has.T
    total[np.diag_indices(len(sets))] = sizes
    return total


def _confirmed(percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids, sets = table.column("doc_id").to_numpy(), list(shingle_sets(table.column("text").combine_chunks()))
        order = np.argsort(ids)
        ids, sets = ids[order], [sets[i] for i in order]
        sizes = np.array([len(s) for s in sets])
        maybe = may_be_near(np.stack([registers(s) for s in sets]), sizes, percent / 100)
        root, group = np.arange(len(ids)), _groups(maybe)
        for g in np.flatnonzero(np.bincount(group) > 1):
            own = np.flatnonzero(group == g)
            shared = shared_counts([sets[i] for i in own]).astype(np.int64)
            union = sizes[own][:, None] + sizes[own] - shared
            root[own] = own[_groups(maybe[np.ix_(own, own)] & (100 * shared >= percent * union))]
        linked = root != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[root[linked]], pa.int64())})

    return links


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: linked documents share a component.

    Two documents are linked if ``100 * shared >= percent * union`` holds for their
    shingle sets; ``component_id`` is the smallest ``doc_id`` reachable, and that
    document is ``kept``.  Needs the columns ``doc_id`` and ``text``; others are
    ignored.  Every input row returns: null and empty texts have no shingles, link
    with nothing and stay, as do rows without a ``doc_id``, whose component is null.
    Rows that repeat a ``doc_id`` count as one document, linked with itself.

    Documents with equal sets count once, so exact copies cost one comparison for
    all.  Only groups of candidates are compared, large groups in tiles over several
    tasks, and a task returns one link for each document rather than all pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = saved(docs.mapInArrow(_sketched, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "sketches")
    same = ["n_shingles", "low", "high"]
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    bands = filled.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band")).repartition("band")
    meeting = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("last > b")
    groups = components(bands.join(meeting, "band").select(F.col("doc_id").alias("a"), "b"))

    sized = groups.join(filled.select("doc_id", "n_shingles").distinct(), groups.node == F.col("doc_id")).select("doc_id", "component", "n_shingles")
    tiles = sized.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / (GROUP_DOCS / 2), F.sum("n_shingles") / (GROUP_SHINGLES / 2))).alias("tiles"))
    tiles = tiles.withColumn("tiles", F.when(F.col("tiles") <= 2, 1).otherwise(F.col("tiles")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    placed = sized.join(tiles, "component").select("doc_id", "component", own.alias("own"), "tiles", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).where("tiles = 1 or own <> other")
    placed = placed.groupBy("doc_id").agg(F.collect_list(F.struct("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).alias("places"))
    compared = docs.join(placed, "doc_id").select("doc_id", "text", F.explode("places").alias("p")).select("doc_id", "text", "p.*")
    links = compared.groupBy("component", "i", "j").applyInArrow(_confirmed(percent), "a long, b long")
    found = components(links)

    named = first.join(found, first.first_id == found.node, "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    linked = sketch.join(named, same, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return linked.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
