"""Counts of the quality rules against a plain reading of their definitions."""

import random
import re

from tidewater.llm.quality import quality


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {w for w in windows if windows.count(w) > 1}
    repeated = len({j for i, w in enumerate(windows) if w in seen for j in (i, i + 1, i + 2)})
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed


def test_counts(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a", "a b", "a b a b a", "x\n\nx\n \nx ", "é|#  日本\x0b<>\x85 y z"]
    texts += ["".join(rng.choice(["a", "bc", "d.", "#", "é"]) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(rng.choice([5, 40, 60, 150]))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(9999)}" for _ in range(n)) for n in (49, 50, 51, 4096)]
    out = quality(spark.createDataFrame([(i, t, "r", "w") for i, t in enumerate(texts)], "doc_id long, text string, rules string, words string"))
    assert out.columns == ["doc_id", "text", "words", "rules"]
    for r in out.collect():
        x = r.rules
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) == counts(texts[r.doc_id]), texts[r.doc_id]
        assert not (x.kept and x.base_failed)


def test_failed_lines_go_and_prose_stays(spark):
    prose = [" ".join(f"{w}{k}{i}" for i, w in enumerate("rain falls on the old harbour while boats wait".split())) + "." for k in range(9)]
    menu = "Home | About | News | Shop | Contact"
    texts = ["\n".join([menu, *prose, "We use cookies. Privacy policy."]), "\n".join(prose), "\n".join([" | ".join(p.split()) for p in prose])]
    out = {r.doc_id: r for r in quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert out[0].text == out[1].text == texts[1]
    assert [out[i].rules.kept for i in range(3)] == [True, True, False]


def test_empty_table(spark):
    assert quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
