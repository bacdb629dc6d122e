"""Packed sequences against a direct encoding of each text."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import packed

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")

ODD = [None, "", "  ", "It's we'll\tEND\r\nx", "é ́x café bar baz", "a\x1cb\x1f \x85c", "<|endoftext|>x <|startoftext|> <|endof text|>",
       "İstanbul ΣΑΣ ẞ", "1234 5½ 你好　世界", "''s' 'S 'LL", "word " * 3000]


def test_pieces_cover_every_id_once(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["over", "The", "unbelievable", "naïve", "zq", "42"]) for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(5)
    rows = packed(docs, TOKENIZER, length=64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()] == want
        assert all(r.doc_tokens == len(want) and r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in own)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sequences[s] == 64 for s in range(len(sequences) - 1))


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert packed(spark.createDataFrame([], schema), TOKENIZER).collect() == []
    assert [(r.doc_id, r.length) for r in packed(spark.createDataFrame([(None, None)] * 2, schema), TOKENIZER).collect()] == [(None, 1)] * 2
