"""The stages one after another over a small folder of tables."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def test_stages_keep_the_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] == left[2] >= left[3] == left[4] > 0
    assert docs.where("text rlike 'AKIA[A-Z0-9]{12}'").count() == 0
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[4]
