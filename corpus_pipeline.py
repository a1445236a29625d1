"""The corpus pipeline: documents of known language, without copies, repeated passages or test items, mixed by weight.

Each stage takes (spark, documents, table folder).  All but the last return
the columns of ``documents``.  :func:`run` writes every stage's result to the
shared folder and reads it again, so a lost executor never costs more than
the stage at work.

Every stage takes rows without an id, repeated rows, null or empty texts, further
columns and empty tables.  Repeated rows stay or go together, and a row without an
id is never taken for a near duplicate.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, mixing, near_dedup, substring_dedup
from ledgerlens.plans.storage import job_table_path
from ledgerlens.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with that language; filters are learned from the labelled ones."""
    return language_id.keep_identified(docs, language_id.learn_filters(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus."""
    cut = substring_dedup.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn for the mix, with the number of copies to take of each."""
    return mixing.draw(docs)


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("test passages", drop_test_passages),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    target = job_table_path(spark, folder, f"corpus-{uuid4().hex}")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{at}")
        docs = spark.read.parquet(f"{target}/{at}")
    return docs
