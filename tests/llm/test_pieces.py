"""Sampled segmentations: exact round trips, reproducible draws, and chances against all paths of a small word."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm.pieces import decoded, encoded, segmented, vocabulary

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizers")

TEXTS = ["a", " ", "  two  spaces ", "▁mark ▁▁", "line\nbreak\ttab\x00", "naïve 日本語 🎈🎈 ß", "x" * 700, "日🎈" * 400, "The quick brown fox " * 40, "é", None, ""]


def test_round_trip_and_reproducible(spark):
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(TEXTS)] + [(None, "lost id", "p")], "doc_id long, text string, pieces string")
    once = encoded(docs.repartition(3), MODEL, power=0.5)
    back = {r.doc_id: r.text for r in once.select("doc_id", decoded("pieces", MODEL).alias("text")).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)} | {None: "lost id"}
    again = encoded(docs.coalesce(1), MODEL, power=0.5, decode=True)
    assert {r.doc_id: r.decoded for r in again.collect()} == back
    assert {r.doc_id: r.pieces for r in once.collect()} == {r.doc_id: r.pieces for r in again.collect()}
    assert encoded(docs.limit(0), MODEL).collect() == []


def paths(text, pieces):
    """Every segmentation of ``text`` with its weight."""
    if not text:
        return {(): 1.0}
    out = {}
    known = {b: i for i, b in enumerate(pieces.bytes) if b and i not in pieces.byte_ids}
    for n in range(1, len(text) + 1):
        if (i := known.get(text[:n])) is not None:
            for rest, weight in paths(text[n:], pieces).items():
                out[(i, *rest)] = pieces.weights[i] * weight
    return out


def test_segmentations_are_drawn_by_their_weight():
    pieces, n = vocabulary(MODEL), 20000
    keys = np.array([random.Random(i).getrandbits(64) for i in range(n)], np.uint64)
    found = Counter(tuple(s.tolist()) for s in segmented(pa.array(["than"] * n), keys, pieces))
    every = paths(b" than", pieces)
    total = sum(every.values())
    assert set(found) <= set(every)
    for path, weight in every.items():
        assert abs(found[path] / n - weight / total) < 0.02


def test_long_words_are_drawn_whole():
    pieces, n, size = vocabulary(MODEL), 2000, 700
    word = b" " + b"x" * size
    known = {b: float(pieces.weights[i]) for i, b in enumerate(pieces.bytes) if b and i not in pieces.byte_ids and b.strip(b" x") == b""}

    def totals(text):
        """Weight of all segmentations of each beginning; the bytes have a factor that keeps the sums in range."""
        found = [1.0]
        for end in range(1, len(text) + 1):
            found.append(sum(found[end - len(b)] * w * 100.0 ** len(b) for b, w in known.items() if text[:end].endswith(b)))
            if found[-1] > 1e100:
                found = [f / found[-1] for f in found]
        return found

    # The chance of a cut after 256 bytes, from the weights on both sides of it; a run of x reads the same from its end.
    cut = Counter()
    for drawn in segmented(pa.array([word[1:].decode()] * n), np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), pieces):
        ends = np.cumsum([len(pieces.bytes[i]) for i in drawn.tolist()])
        assert ends[-1] == len(word)
        cut.update(p for p in (255, 256, 257) if p in ends)
    after = totals(b"x" * 445)
    before = totals(word[:256])
    through = sum(before[256 - i] * after[445 - (len(b) - i)] * w * 100.0 ** len(b) for b, w in known.items() for i in range(1, len(b)) if b.strip(b"x") == b"")
    chance = before[256] * after[445] / (before[256] * after[445] + through)
    assert 0.05 < chance < 0.99
    for p in (255, 256, 257):
        assert abs(cut[p] / n - chance) < 0.05
