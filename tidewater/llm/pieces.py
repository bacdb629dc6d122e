"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary, and back.

All ways to cut a word into pieces form a lattice.  Going forward, each place gathers
the weight of all paths that lead to it; going backward, a path is drawn by these
weights.  Draws are a function of the row's key, the word and the step, so a text is
always cut the same way, on any machine and in any order.

No piece continues over a space, so words are cut one by one, and words that occur
often share one lattice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import blocks, byte_sums, mix, span_hashes

_BLOCK = 1 << 20
#: Bits of a hash that lead to its neighbourhood among sorted ones.
LEADING = 16


class Vocabulary:
    """The pieces of a model as bytes, with a space for the mark of a word's beginning."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        written = {i: model.id_to_piece(i).replace("\u2581", " ").encode() for i in plain} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.bytes = [written.get(i, b"") for i in ids]
        # Pieces are ranked by their score, and the n-th most common word has about 1/n of the weight of the first.
        self.weights = np.zeros(len(self.bytes))
        self.weights[sorted(plain, key=lambda i: -model.get_score(i))] = 1 / np.arange(2, len(plain) + 2)
        self.weights[self.byte_ids] = 1 / (len(plain) + 2)
        data = np.frombuffer(b"".join(written[i] for i in plain), np.uint8)
        ends = np.cumsum([len(written[i]) for i in plain])
        starts = np.concatenate(([0], ends[:-1]))
        sums = byte_sums(data)
        hashes = span_hashes(sums, starts, ends)
        sizes, ids = ends - starts, np.array(plain)
        #: For each length, the sorted hashes of all beginnings of pieces, where those with each leading bits start, and the piece that ends there or -1.
        self.begins = []
        for n in range(1, int(sizes.max()) + 1):
            known = np.unique(span_hashes(sums, starts[sizes >= n], starts[sizes >= n] + n))
            whole = np.full(len(known), -1)
            whole[np.searchsorted(known, hashes[sizes == n])] = ids[sizes == n]
            self.begins.append((known, np.searchsorted(known, np.arange(1 << LEADING, dtype=np.uint64) << np.uint64(64 - LEADING)), whole))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _first(values: np.ndarray, at: np.ndarray, last: np.ndarray, reached) -> np.ndarray:
    """From each place ``at`` on, the first of ``values`` that is ``reached``, or ``last``.

    The places are close to it, so a few steps find it sooner than a binary search of all values.
    """
    left = np.arange(len(at))
    while len(left):
        left = left[(at[left] < last[left]) & ~reached(values[at[left]], left)]
        at[left] += 1
    return at


def _order(values: np.ndarray) -> np.ndarray:
    """A stable order of small values; sorting them with their places packed in is much faster than ``argsort``."""
    return np.sort(values << 32 | np.arange(len(values))) & (1 << 32) - 1


def lattice(data: np.ndarray, first: np.ndarray, last: np.ndarray, pieces: Vocabulary, power: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The edges into each place of the words ``[first, last)``: bounds by place, where they start, their piece, and running chances.

    A place is a position in ``data`` plus the number of words before it, so the end of
    a word and the beginning of the next differ.
    """
    sums = byte_sums(data)
    word = np.repeat(np.arange(len(first)), last - first)
    at = np.arange(len(word)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[word]
    starts, ends, found = [], [], []
    live, limit = at, last[word]
    number = word
    single = np.zeros(len(data) + 1, dtype=bool)
    for n, (begins, leading, ids) in enumerate(pieces.begins, 1):
        fits = live + n <= limit
        live, limit, number = live[fits], limit[fits], number[fits]
        hashes = span_hashes(sums, live, live + n)
        near = np.minimum(leading[hashes >> np.uint64(64 - LEADING)], len(begins) - 1)
        at_hash = _first(begins, near, np.full(len(near), len(begins) - 1), lambda found, i: found >= hashes[i])
        fits = begins[at_hash] == hashes
        live, limit, number, piece = live[fits], limit[fits], number[fits], ids[at_hash[fits]]
        whole = piece >= 0
        starts.append(live[whole] + number[whole])
        ends.append(live[whole] + number[whole] + n)
        found.append(piece[whole])
        single[live[whole][_chars(data, live[whole]) == n]] = True
        if not len(live):
            break
    # A character without a piece of its own is spelt in bytes.
    lead = np.maximum.accumulate(np.where((data[at] & 0xC0) != 0x80, np.arange(len(at)), 0)) if len(at) else at
    spelt = ~single[at[lead]]
    starts.append(at[spelt] + word[spelt])
    ends.append(at[spelt] + word[spelt] + 1)
    found.append(pieces.byte_ids[data[at[spelt]]])

    start, end, piece = map(np.concatenate, (starts, ends, found))
    # Logarithms keep the sums of words of any length in range.
    weight = power * np.log(pieces.weights[piece])
    size = len(data) + len(first) + 1
    total = np.full(size, -np.inf)
    total[first + np.arange(len(first))] = 0
    origin = np.zeros(size, np.int64)
    origin[first + np.arange(len(first))] = first + np.arange(len(first))
    step = start - np.maximum.accumulate(origin)[start]
    order = _order(step)
    bounds = np.searchsorted(step[order], np.arange(step.max(initial=0) + 2))
    for i, j in zip(bounds[:-1], bounds[1:]):
        # Edges that begin equally far into their words end in different places.
        now = order[i:j]
        total[end[now]] = np.logaddexp(total[end[now]], total[start[now]] + weight[now])
    order = _order(end)
    start, end, piece, weight = start[order], end[order], piece[order], weight[order]
    share = np.exp(total[start] + weight - total[end])
    into = np.searchsorted(end, np.arange(size + 1))
    running = np.cumsum(share)
    running -= np.concatenate(([0], running))[into[end]]
    return into, start, piece, end + np.minimum(running, 1)


def _chars(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bytes of the character that begins at each position."""
    lead = data[at]
    return 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)


def _spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of the words, each with the spaces before it, and the row of each."""
    space = data == 32
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    return bounds, np.searchsorted(offsets, bounds[:-1], "right") - 1


def segmented(column: pa.Array, keys: np.ndarray, pieces: Vocabulary, power: float = 1.0) -> Iterator[np.ndarray]:
    """The ids of each text's pieces, drawn by its 64-bit key.  Low powers even out the chances of all segmentations."""
    column = column.fill_null("").cast(pa.large_string())
    column = pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string())))
    for row0, data, offsets in blocks(column, _BLOCK):
        rows = len(offsets) - 1
        if not len(data):
            yield from (np.zeros(0, np.int32) for _ in range(rows))
            continue
        bounds, row = _spaced_words(data, offsets)
        hashes = span_hashes(byte_sums(data), bounds[:-1], bounds[1:])
        _, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (bounds[1:] - bounds[:-1])[example]
        last = np.cumsum(sizes)
        first = last - sizes
        text = data[np.repeat(bounds[:-1][example] - first, sizes) + np.arange(last[-1])]
        into, start, piece, running = lattice(text, first, last, pieces, power)

        words = np.searchsorted(row, np.arange(rows + 1))
        seed = mix(keys[row0 + row] + (np.arange(len(row)) - words[row]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        place, live = (last + np.arange(len(last)))[kind], np.arange(len(kind))
        begin = (first + np.arange(len(first)))[kind]
        drawn, owner = [], []
        while len(live):
            seed = mix(seed + np.uint64(0xD1B54A32D192ED03))
            chance = (seed >> np.uint64(11)) * 2.0 ** -53
            drawn_at = place + chance
            edge = _first(running, into[place], into[place + 1] - 1, lambda found, i: found > drawn_at[i])
            drawn.append(piece[edge])
            owner.append(live)
            place = start[edge]
            more = place > begin
            place, live, begin, seed = place[more], live[more], begin[more], seed[more]
        counts = np.bincount(np.concatenate(owner), minlength=len(kind))
        ends = np.cumsum(counts)
        out = np.zeros(ends[-1], np.int32)
        for step, (ids, own) in enumerate(zip(drawn, owner)):
            out[ends[own] - 1 - step] = ids
        cuts = np.concatenate(([0], ends))[words]
        yield from (out[i:j] for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _text(ids: np.ndarray, known: list[bytes]) -> str:
    """The text that was cut into these pieces; the first begins with a space that was not in it."""
    return b"".join(map(known.__getitem__, ids.tolist()))[1:].decode()


def encoded(docs: DataFrame, model: str, power: float = 1.0, seed: int = 0, decode: bool = False) -> DataFrame:
    """``(doc_id, pieces)``: a sampled segmentation of each text, seeded by ``doc_id`` and ``seed``.

    With ``decode``, a column ``decoded`` holds the text put together again from the
    pieces, to verify them without sending them to a second Python worker.
    Null and empty texts have no pieces.  Rows with the same ``doc_id`` and text, and
    those without a ``doc_id``, are cut alike.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in batches:
            keys = mix(batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.uint64(seed))
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                found = list(segmented(rows.column("text"), keys[at:at + 2000], known, power))
                ends = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
                out = {"doc_id": rows.column("doc_id"), "pieces": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))}
                if decode:
                    out["decoded"] = pa.array([_text(ids, known.bytes) for ids in found], pa.string())
                yield pa.RecordBatch.from_pydict(out)

    columns = "doc_id long, pieces array<int>" + (", decoded string" if decode else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, columns)


def decoded(pieces: Column, model: str) -> Column:
    """The text that was cut into ``pieces``, exactly; empty for no pieces and for null."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = vocabulary(model).bytes
        for batch in batches:
            yield pd.Series([_text(ids, known) if ids is not None else "" for ids in batch], dtype=object)

    return F.pandas_udf(decode, "string")(pieces)
