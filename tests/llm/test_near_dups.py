"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from tidewater.llm import near_dups

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "dor", "fel", "gim", "hut", "jas", "pek")]


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def corpus(seed):
    """Families of edited copies, made up for the test, with odd rows between them."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "one two", "one  TWO", "one two three", "Ünï\tcode 日本 x\x0by"]
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.choice([4, 5, 6, 12, 80, 200]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 18 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy) if rng.random() < 0.7 else "\n".join(copy).upper())
    rng.shuffle(texts)
    return [(i * 7 + 3, t) for i, t in enumerate(texts)]


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_match_brute_force(spark, monkeypatch):
    rows = corpus(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(3)
    assert result(near_dups.near_duplicates(docs)) == expected(rows)
    monkeypatch.setattr(near_dups, "GROUP_DOCS", 4)
    assert result(near_dups.near_duplicates(docs)) == expected(rows)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_dups.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    text = "a b c d e f g"
    out = near_dups.near_duplicates(spark.createDataFrame([(None, text), (2, text), (2, text), (9, text)], schema)).collect()
    assert sorted(((r.doc_id, r.kept) for r in out), key=str) == [(2, True), (2, True), (9, False), (None, True)]


def test_hash_of_a_text_does_not_depend_on_its_neighbours():
    texts = [t for _, t in corpus(2)]
    together = list(near_dups.shingle_sets(pa.array(texts, pa.string())))
    for text, found in zip(texts, together):
        assert np.array_equal(found, next(near_dups.shingle_sets(pa.array([text], pa.string()))))
        assert len(found) == len(shingles(text))


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(5)
    both, a, b = (np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (8000, 1000, 1000))
    x, y = (near_dups.registers(np.union1d(both, s)) for s in (a, b))
    assert abs(np.mean(x == y) - 0.8) < 0.1
