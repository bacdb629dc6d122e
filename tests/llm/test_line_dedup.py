"""Repeated lines against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from tidewater.llm import line_dedup
from tidewater.llm.line_dedup import normalised, similar, without_repeated_lines

WORDS = "amber basalt cedar delta ember fjord garnet harbor island juniper kelp lagoon meadow nectar".split()


def test_similarity_counts_the_longest_common_subsequence():
    def common(a, b):
        row = [0] * (len(b) + 1)
        for c in a:
            new = [0]
            for j, d in enumerate(b):
                new.append(row[j] + 1 if c == d else max(new[-1], row[j + 1]))
            row = new
        return row[-1]

    rng = random.Random(2)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(12))) for _ in range(2))
        for least in (0.3, 0.6, 0.9):
            assert similar(a, b, least) == (2 * common(a, b) >= least * (len(a) + len(b)))


def test_a_pair_that_meets_in_many_places_is_compared_once(monkeypatch):
    compared = []
    monkeypatch.setattr(line_dedup, "similar", lambda a, b, least: compared.append((a, b)) or similar(a, b, least))
    rows = [(place, 0, 0, key, text) for place in range(40) for key, text in ((7, "amber basalt cedar"), (8, "amber basalt cedars"))]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["component", "i", "j", "line", "text"])
    found = [pair for out in line_dedup._linked(0.9)(iter([batch])) for pair in out.to_pylist()]
    assert {frozenset(pair.values()) for pair in found} == {frozenset((7, 8))}
    assert len(compared) <= 2


def test_the_likeliest_pairs_spare_the_others_of_their_group(monkeypatch):
    def edited(line, at):
        """``line`` with three letters replaced and four pairs of neighbours swapped from ``at`` on."""
        letters = list(line)
        for k in range(at, at + 9, 3):
            letters[k] = "x"
        for k in range(at + 9, at + 25, 4):
            letters[k:k + 2] = letters[k + 1], letters[k]
        return "".join(letters)

    first = "abcdefghijklmnopqrstuvw" * 5
    middle = edited(first, 10)
    last = edited(middle, 60)
    assert similar(first, middle, 0.92) and similar(middle, last, 0.92) and not similar(first, last, 0.92)
    compared = []
    monkeypatch.setattr(line_dedup, "similar", lambda a, b, least: compared.append((a, b)) or similar(a, b, least))
    found = line_dedup.links(np.zeros(3, int), np.array([1, 2, 3]), [first, last, middle], 0.92)
    assert {frozenset(pair) for pair in found} == {frozenset((1, 3)), frozenset((2, 3))}
    assert len(compared) == 2


def test_one_occurrence_of_each_group_stays(spark):
    rng = random.Random(6)
    long = [" ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60)) for _ in range(6)]
    near = long[0] + " tail"
    rows = [(5, f"{long[0]}\nonly here\n\n{long[1]}"), (7, f"{near.upper()}!\n{long[2]}\n{long[2]}"), (2, f"{long[1]}\n..."), (9, long[1]), (8, None), (11, ""), (None, long[1])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, line string").repartition(3)
    out = {r.doc_id: (r.text, sorted(r.dropped)) for r in without_repeated_lines(docs).collect()}
    assert similar(normalised(long[0]), normalised(near.upper() + "!"))
    assert out == {5: (f"{long[0]}\nonly here\n", [3]), 7: (long[2], [0, 2]), 2: (f"{long[1]}\n...", []), 9: ("", [0]), 8: (None, []), 11: ("", []), None: (long[1], [])}


def _edited_lines_found(spark, rng, lines):
    """The share of ``lines`` that go from a copy of them with one letter changed, by those that a comparison of all pairs links."""
    def edited(line):
        at = rng.choice([i for i, c in enumerate(line) if c != " "])
        return line[:at] + rng.choice("bcdfg".replace(line[at], "")) + line[at + 1:]

    pairs = [(line, edited(line)) for line in lines]
    assert all(similar(a, b) for a, b in pairs)
    docs = spark.createDataFrame([(0, "\n".join(a for a, _ in pairs)), (1, "\n".join(b for _, b in pairs))], "doc_id long, text string")
    first, second = without_repeated_lines(docs).orderBy("doc_id").collect()
    assert first.dropped == []
    return len(second.dropped) / len(pairs)


def _made_up(rng, words):
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(3, 9))) for _ in range(words))


def test_long_lines_with_one_edit_are_found(spark):
    rng = random.Random(3)
    assert _edited_lines_found(spark, rng, [_made_up(rng, rng.randrange(8, 41)) for _ in range(400)]) > 0.98


def test_short_lines_with_one_edit_are_found(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice("明月光地上霜举头望低思故乡春眠不觉晓") for _ in range(rng.randrange(12, 30))) for _ in range(200)]
    assert _edited_lines_found(spark, rng, lines + [_made_up(rng, rng.randrange(3, 6)) for _ in range(200)]) > 0.95


def test_lines_with_other_figures_stay(spark):
    docs = spark.createDataFrame([(1, "12.50\ntotal 310 of 977"), (2, "99.99\ntotal 845 of 122"), (3, "12.50")], "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in without_repeated_lines(docs).collect()} == {1: [], 2: [], 3: [0]}


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
