"""Fingerprints and neighbours against a plain reading of their definitions."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tidewater.llm.spotsigs import ANCHORS, compared_with_next, fingerprints, likeness


def signatures(text):
    words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()
    spots = set()
    for i, w in enumerate(words):
        chain = [x for x in words[i + 1:] if x not in ANCHORS][:2]
        if w in ANCHORS and len(chain) == 2:
            spots.add((w, *chain))
    return spots or {tuple(words)}


def test_neighbours_and_likeness(spark):
    rng = random.Random(1)
    vocabulary = [*ANCHORS[:12], *(f"w{i}" for i in range(40)), "Été."]
    texts = [None, "", "abc", "the", "the end", "!!"] + [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 120))) for _ in range(50)]
    rows = [(i * 3 - 20, t, 0) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in compared_with_next(spark.createDataFrame(rows, "doc_id long, text string, bucket int").repartition(4)).collect()}
    assert len(out) == len(rows)
    for k, (i, text, _) in enumerate(rows):
        text, other, r = text or "", rows[(k + 1) % len(rows)][1] or "", out[i]
        edited = text[:len(text) - len(text) // 4] + other[:len(text) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for found, x in ((r.near_edited, edited), (r.near_next, other)):
            a, b = signatures(text), signatures(x)
            want = len(a & b) / len(a | b)
            assert abs(found - want) < 1e-9


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert compared_with_next(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "b"), (None, None), (4, "same"), (4, "same"), (4, "x" * 9)]
    assert len(compared_with_next(spark.createDataFrame(rows, schema)).collect()) == 5
    a, b = fingerprints(pa.array(["of the same words", "of the same words"]))
    assert np.array_equal(a, b) and likeness(a, b) == 1


def test_a_short_text_beside_a_long_one_keeps_its_small_likeness():
    long = np.arange(400, dtype=np.uint32)
    assert likeness(long[:2], long) == 2 / 400
    assert likeness(long[:2], long, least=0.5) == 0 and likeness(long[:300], long, least=0.5) == 0.75
