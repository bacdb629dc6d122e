"""Token sequences of fixed length, cut from the concatenation of all documents.

The first pass encodes each text and numbers its tokens from the start of its
partition.  The totals of the partitions, summed in order, give every document its
place in the whole stream.  The second pass cuts the stream into windows; a
document that crosses a boundary yields one piece for each window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved

#: Most different words whose ids a worker remembers.
REMEMBERED = 600_000


#: The printable character that byte-level vocabularies write for each byte.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = dict(zip(_SHOWN, _SHOWN)) | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class _WordIds(dict):
    """The encoded ids of each word, as little-endian bytes.

    The tokenizer lower-cases, drops white space and never joins what it separates,
    so a text's ids are those of its words in turn, and those of a word with a
    closing mark are the word's and the mark's.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokens = self.tokenizer.model.tokenize
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        if text[-1] in ".," and text[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif text.isalpha() and max(text) < "\u0130":
            # Letters of western languages need no rules but lower case, which saves most of the time.
            ids = np.array([t.id for t in self.tokens(text.lower().encode().decode("latin-1").translate(_BYTE_CHARS))], self.kind).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        self[word] = ids
        return ids


_loaded: dict[str, _WordIds] = {}


def _word_ids(path: str) -> _WordIds:
    if path not in _loaded:
        _loaded[path] = _WordIds(path)
    return _loaded[path]


def _encoded(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _word_ids(tokenizer)
        end, width = np.array([end_id], ids.kind).tobytes(), ids.kind.itemsize
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                tokens = [b"".join(map(ids.__getitem__, (text or b"").split())) + end for text in rows.column("text").cast(pa.binary()).to_pylist()]
                counts = np.array([len(t) // width for t in tokens], np.int64)
                ends = start + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(tokens), part, np.int32)), pa.array(ends - counts), pa.array(counts), pa.array(tokens, pa.binary())],
                    ["doc_id", "part", "start_in_part", "doc_tokens", "tokens"])
                start = int(ends[-1])

    return encode


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(doc_id, part, start_in_part, doc_tokens, tokens)``: each text's ids and ``end_id``, placed in its partition.

    ``tokens`` holds little-endian unsigned integers of two bytes, or of four if
    the vocabulary has more than 65,536 entries.
    """
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _encoded(tokenizer, end_id), "doc_id long, part int, start_in_part long, doc_tokens long, tokens binary")


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                first, size = rows.column("first").to_numpy(), rows.column("doc_tokens").to_numpy()
                tokens = rows.column("tokens").to_pylist()
                windows = (first + size - 1) // length - first // length + 1
                doc = np.repeat(np.arange(len(first)), windows)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
                sequence = first[doc] // length + nth
                start = np.maximum(sequence * length, first[doc])
                end = np.minimum((sequence + 1) * length, first[doc] + size[doc])
                pieces, sums = [], []
                for d, i, j in zip(doc.tolist(), (start - first[doc]).tolist(), (end - first[doc]).tolist()):
                    width = len(tokens[d]) // int(size[d])
                    piece = np.frombuffer(tokens[d], f"<u{width}")[i:j].astype("<u4").tobytes()
                    pieces.append(piece)
                    sums.append(zlib.crc32(piece))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array(start - first[doc]), pa.array(end - start), pa.array(sums, pa.int64()),
                     pa.array(size[doc]), pa.array(sequence), pa.array(start - sequence * length), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut


def packed(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of all sequences: ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids)``.

    Documents follow one another without gaps, so every sequence but the last holds
    exactly ``length`` ids and nothing but the last needs padding.  ``start`` counts
    the document's ids before the piece, ``offset`` the sequence's; ``ids`` are
    unsigned 32-bit little-endian, and ``ids_crc32`` is their checksum.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is
    the end id alone.  Repeated rows and rows without a ``doc_id`` are packed like any
    other.  An empty table gives no rows.
    """
    tokens = saved(encoded(docs, tokenizer, end_id), "tokens")
    # One row for each partition of the first pass.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("first"), "doc_tokens", "tokens")
    return placed.mapInArrow(_cut(length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
