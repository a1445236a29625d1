"""Corpus jobs: each applies one operator to the tables of a folder and returns its full result."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    token_counts,
    topk_search,
    url_filter,
)
from ledgerlens.plans.storage import job_table_path
from ledgerlens.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
GOOD_TEXT = 0.3  # least score of a text that is predicted to be good

#: Rules of the page filter: (host, start of the path) and verdict.
PAGE_RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-word passages of the benchmark items in every document."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; counts are kept for the next run over the same folder.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` if not given.
    """
    return token_counts.count_tokens(
        _table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER),
        job_table_path(spark, folder, "token_counts"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document enters a mix with smoothed source, language and topic shares."""
    return mixing.mixture(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of 20 words or more from earlier text."""
    return substring_dedup.removal_report(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language_id.fold("doc_id", 4) == 2
    filters = language_id.learn_filters(docs.where(~held_out))
    return language_id.identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), PAGE_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return topk_search.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on three-word shingles with a similarity of 0.85."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    held_out = language_id.fold("doc_id", 5) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_TEXT).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays of every document's text; all documents are read anew, as their files may have changed."""
    return exact_dedup.exact_duplicates(spark, table_path(folder, "documents"), job_table_path(spark, folder, f"copies-{uuid4().hex}"))
