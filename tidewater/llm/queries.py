"""Corpus operators applied to the table ``documents`` of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language_id, merkle, pieces, toxicity
from tidewater.llm.licences import licences
from tidewater.llm.line_dedup import without_repeated_lines
from tidewater.llm.near_dups import near_duplicates
from tidewater.llm.packing import packed
from tidewater.llm.prefix_trie import prefix_tree
from tidewater.llm.quality import quality
from tidewater.llm.secret_scan import BASE_KINDS, without_secrets
from tidewater.llm.spotsigs import compared_with_next
from tidewater.llm.warc import read_archives, write_archives
from tidewater.session import shared_dir

#: A third of the documents, by id, which no model learns from.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"
#: Scores from here on count as toxic.
TOXIC = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences of 4,096 tokens."""
    return packed(_documents(spark, folder), word_tokenizer()).drop("ids")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the spans of the secrets in each document."""
    written = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    base = "filter(secrets, s -> s.kind in ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return without_secrets(_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS),
        F.expr(f"sha2(array_join({written.format(base)}, ','), 256)").alias("base_sha256"),
        F.expr(f"array_join({written.format('secrets')}, ',')").alias("spans"))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that occur earlier in the corpus, and how many those were."""
    return without_repeated_lines(_documents(spark, folder).select("doc_id", "text")).select("doc_id", F.size("dropped").cast("long").alias("n_dropped"), "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    return quality(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "rules.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and the one document of it to keep."""
    return near_duplicates(_documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles of two thirds of the documents; the rest is held out."""
    docs = _documents(spark, folder)
    known = language_id.profiles(docs.where(f"coalesce(not ({HELD_OUT}), true)"))
    return language_id.predicted(docs.select("doc_id", "text"), known).select("doc_id", F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "lang_pred", "score")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to that of an edited copy and of the next document."""
    return compared_with_next(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the documents; the rest is held out."""
    docs, labels = _documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet")
    weights = toxicity.classifier(docs.where(f"not ({HELD_OUT})"), labels.where(f"not ({HELD_OUT})"))
    return toxicity.scored(docs, weights).select(
        "doc_id", F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "score", F.expr(f"cast(score >= {TOXIC} as int)").alias("predicted"))


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document, with their spans and coverage."""
    return licences(_documents(spark, folder).select("doc_id", "text")).select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document, and a digest of the text decoded from it."""
    found = pieces.encoded(_documents(spark, folder), piece_model(), decode=True)
    return found.select("doc_id", "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each page, read the archives back, and tell how each page is stored there."""
    path = shared_dir(spark, "page-archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    number = "cast(substring_index({}, ':', -1) as long)"
    return read_archives(spark, path).select(
        F.expr(number.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(number.format("refers_to")).alias("refers_to"), "problem")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove each document against the digest of all, and see which proofs fail once line breaks are lost from half of the texts."""
    docs = _documents(spark, folder)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.expr("if(crc32(cast(cast(doc_id as string) as binary)) % 2 = 0, replace(text, '\n', ''), text)")
    leaves = docs.select("doc_id", "source", merkle.digest(*fields, F.col("text")).alias("leaf"), merkle.digest(*fields, changed).alias("changed_leaf"))
    proofs = merkle.manifest(leaves, "leaf", "source", "doc_id")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         merkle.folded(F.col("row.changed_leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """What the conversations share once each starts with up to five turns of the first one of its hundred."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_tree(turns, base="conv_id - conv_id % 100", head="crc32(cast(cast(conv_id as string) as binary)) % 6", longest=5)
