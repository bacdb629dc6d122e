"""Document fingerprints from spot signatures.

Each common word of a text anchors a signature: the word and the chain of content
words after it.  Headers, menus and other text without common words leave little
trace.  A fingerprint is the set of a text's signatures.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import MARK, blocks, byte_sums, mix, span_hashes, word_spans

#: Common words of English, French, German and Spanish.
ANCHORS = ("a an and are as at be by can do for from had has have he in is it of on or said that the there this to was were will with "
           "au ce dans de des du en est et il la le les ne pas pour que qui sur un une "
           "auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu "
           "al como con del el es las lo los más no para por se su una y").split()
#: Content words of a chain.
CHAIN = 2


def _hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for _, data, offsets in blocks(pc.utf8_lower(column.cast(pa.string()))):
        start, end, row = word_spans(data, offsets, MARK[data])
        yield span_hashes(byte_sums(data), start, end), row, len(offsets) - 1


_anchors = np.sort(np.concatenate([h for h, _, _ in _hashes(pa.array(ANCHORS))]))


def fingerprints(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 32-bit signatures of each text; a null counts as empty.

    A text without a signature gets one that stands for all its words, so equal texts
    have equal fingerprints and no fingerprint is empty.
    """
    for words, row, rows in _hashes(column):
        common = _anchors[np.minimum(np.searchsorted(_anchors, words), len(_anchors) - 1)] == words
        anchor, content = np.flatnonzero(common), np.flatnonzero(~common)
        after = np.searchsorted(content, anchor)
        whole = after + CHAIN <= len(content)
        anchor, after = anchor[whole], after[whole]
        if len(anchor):
            whole = row[content[after + CHAIN - 1]] == row[anchor]
            anchor, after = anchor[whole], after[whole]
        spots = words[anchor]
        for k in range(CHAIN):
            spots = mix(spots * np.uint64(0x9E3779B97F4A7C15) + words[content[after + k]])
        bounds = np.searchsorted(row[anchor], np.arange(rows + 1))
        ends = np.searchsorted(row, np.arange(rows + 1))
        for i in range(rows):
            own = (spots[bounds[i]:bounds[i + 1]] >> np.uint64(32)).astype(np.uint32)
            if not len(own):
                own = np.frombuffer(hashlib.sha256(words[ends[i]:ends[i + 1]].tobytes()).digest()[:4], np.uint32)
            yield np.unique(own)


def length_range(size: int, least: float) -> int:
    """Sets whose ranges are more than one apart cannot reach the likeness ``least``."""
    return int(math.log(size, 1 / least))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0) -> float:
    """The Jaccard similarity of two fingerprints.  With ``least``, it is 0 if their lengths show that it is less than that."""
    if least and (abs(length_range(len(a), least) - length_range(len(b), least)) > 1 or min(len(a), len(b)) < least * max(len(a), len(b))):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def _with_next(docs: DataFrame) -> DataFrame:
    """``(bucket, extra, doc_id, text)``: ranges of ids, each followed by the first document of the next range as ``extra``."""
    lowest = -(1 << 63)
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("at", F.coalesce("doc_id", F.lit(lowest)))
    ranges = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(c) for c in docs.approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.1 / ranges)}) if ranges > 1 else []
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda c: c <= F.col("at")))
    # One row for each range.
    first = sorted((r.bucket, r.first) for r in docs.groupBy(bucket.alias("bucket")).agg(F.min("at").alias("first")).collect())
    firsts, before = [None] * (len(cuts) + 1), [0] * (len(cuts) + 1)
    for k, (b, at) in enumerate(first):
        firsts[b], before[b] = at, first[k - 1][0]
    own = F.struct(F.col("bucket"), F.lit(False).alias("extra"))
    again = F.struct(F.get(F.array(*map(F.lit, before)), F.col("bucket")).alias("bucket"), F.lit(True).alias("extra"))
    is_first = F.col("at") == F.get(F.array(*map(F.lit, firsts)).cast("array<long>"), F.col("bucket"))
    placed = docs.withColumn("bucket", bucket).select("doc_id", "at", "text", F.explode(F.when(is_first, F.array(own, again)).otherwise(F.array(own))).alias("place"))
    return placed.select("place.*", "doc_id", "at", "text").repartition("bucket").sortWithinPartitions("bucket", "extra", "at", "text").drop("at")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            prints = list(fingerprints(rows.column("text")))
            now = [(b, x, i, t or "", p) for b, x, i, t, p in zip(*(rows.column(c).to_pylist() for c in ("bucket", "extra", "doc_id", "text")), prints)]
            pairs = [(a, b) for a, b in zip([last, *now] if last else now, now if last else now[1:]) if a[0] == b[0] and not a[1]]
            last = now[-1]
            edited = [a[3][:len(a[3]) - len(a[3]) // 4] + b[3][:len(a[3]) // 4] for a, b in pairs]
            others = list(fingerprints(pa.array(edited, pa.string())))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                pa.array([a[4].astype(">u4").tobytes().hex() for a, _ in pairs], pa.string()), pa.array([o.astype(">u4").tobytes().hex() for o in others], pa.string()),
                pa.array([likeness(a[4], o) for (a, _), o in zip(pairs, others)], pa.float64()), pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64())], names)


def compared_with_next(docs: DataFrame) -> DataFrame:
    """The fingerprint of each text, of an edited copy, and how like they are.

    The edited copy has its last quarter replaced by as much of the beginning of the
    next document by ``doc_id`` (the first document follows the last).  Returns
    ``doc_id``, ``n_chars`` in code points, ``edited_sha256``, the two fingerprints in
    hexadecimal, and the likeness of the text's fingerprint to the copy's and to the
    next document's.

    Needs ``doc_id`` and ``text``.  Null texts count as empty.  Rows without a ``doc_id``
    come first, and rows with the same one follow one another by text.  Documents move
    once, in ranges of ids; of each range only the first document is sent twice.
    """
    return _with_next(docs).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
