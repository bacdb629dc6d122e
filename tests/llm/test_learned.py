"""Held-out accuracy of the language and toxicity models, on made-up words."""

import random

from tidewater.llm import language_id, toxicity
from tidewater.llm.queries import languages, toxicity_scores


def test_language_profiles(spark):
    rng = random.Random(7)
    syllables = {"aa": ["ka", "ki", "ku"], "bb": ["sto", "gre", "lum"], "cc": ["щи", "жа", "ёл"]}
    write = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    known = spark.createDataFrame([(lang, write(lang, 60)) for lang in syllables for _ in range(20)] + [(None, "x"), ("aa", None)], "lang string, text string")
    profiles = language_id.profiles(known)
    assert sorted(profiles) == ["aa", "bb", "cc"]
    rows = [(f"{lang}{i}", write(lang, 3 + i), "g") for lang in syllables for i in range(20)] + [("und1", None, "g"), ("und2", "12 !?", "g"), ("und3", "", "g")]
    out = language_id.predicted(spark.createDataFrame(rows, "id string, text string, guess string"), profiles).collect()
    assert all(r.id.startswith(r.lang_pred) and 0 <= r.score <= 1 and r.guess == "g" for r in out) and len(out) == len(rows)
    assert language_id.predicted(spark.createDataFrame(rows, "id string, text string, guess string"), {}).where("lang_pred <> 'und'").count() == 0


def test_toxic_words_are_learned_from_confirmed_and_unlabelled_texts(spark):
    rng = random.Random(9)
    words, bad = [f"w{i}" for i in range(300)], ["grubble", "snarkish", "vexoid"]

    def write(toxic):
        text = [rng.choice(words) for _ in range(60)]
        return " ".join(text + [rng.choice(bad) for _ in range(4)] if toxic else text)

    truth = {i: i % 8 == 0 for i in range(2400)}
    docs = spark.createDataFrame([(i, write(t)) for i, t in truth.items()] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in truth.items() if i % 3 == 0] + [(1, None)], "doc_id long, toxic int")
    out = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.classifier(docs.where("doc_id < 1600"), labels.where("doc_id < 1600"))).collect()}
    assert len(out) == 2402 and out[-1] == out[-2] < 0.7
    assert sum((out[i] >= 0.7) == truth[i] for i in range(1600, 2400)) >= 780
    assert toxicity.classifier(docs, labels.where("toxic = 0")) is None
    assert toxicity.scored(docs.limit(5), None).where("score = 0").count() == 5


def test_tables_with_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and text is not null")
    right, total = found.where("lang = lang_pred").count(), found.count()
    assert right >= 0.9 * total > 0
    assert toxicity_scores(spark, folder).count() == docs.count()
