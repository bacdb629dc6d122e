"""Prepare a corpus for training: clean, deduplicate, redact and pack the table ``documents``.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run`` writes each
result as Parquet to the shared working folder and gives the next stage what it reads
there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import without_repeated_lines
from tidewater.llm.near_dups import near_duplicates
from tidewater.llm.packing import packed
from tidewater.llm.quality import quality
from tidewater.llm.queries import word_tokenizer
from tidewater.llm.secret_scan import without_secrets
from tidewater.llm.tables import saved


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a stage has changed the text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")) if "n_chars" in docs.columns else docs


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that are rejected."""
    return _measured(quality(docs).where("rules.kept").drop("rules"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of each line that repeats across documents."""
    return _measured(without_repeated_lines(docs).drop("dropped"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the text by their kind."""
    return _measured(without_secrets(docs).drop("secrets"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining text into token sequences of fixed length."""
    return packed(docs, word_tokenizer())


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
