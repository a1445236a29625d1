"""The corpus pipeline on odd rows; all texts here are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing


def passage(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(words))


def through_all_stages(spark, docs, folder, benchmark):
    spark.createDataFrame(benchmark, "item_id long, text string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    kept = []
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.mode("overwrite").parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
        assert docs.columns[:len(columns)] == columns
        kept.append(docs.count())
    return docs, kept


def test_repeated_rows_missing_ids_and_taken_names(spark, scratch_dir):
    item = passage(1, 30)
    rows = [(k, passage(k + 10), "aa", "s") for k in range(12)]
    rows += [(0, passage(10), "aa", "s")] * 2 + [(None, passage(50), "aa", None)] * 2 + [(20, None, "aa", "s"), (21, "", None, "s"), (22, passage(60) + " " + item, "aa", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({name: F.lit("own") for name in ("topic", "rate", "copies", "score", "component_id")})
    mixed, kept = through_all_stages(spark, docs, scratch_dir, [(1, item), (None, None)])
    assert mixed.columns[-3:] == ["topic_", "rate_", "copies_"] and mixed.where("topic = 'own'").count() == kept[-1]
    ids = [r["doc_id"] for r in mixed.collect()]
    assert 22 not in ids and ids.count(0) in (0, 3) and ids.count(None) in (0, 1, 2)
    assert kept[-2] - len([k for k in (20, 21) if k in ids]) >= kept[-1] > 0


@pytest.mark.parametrize("columns", ["doc_id long, text string, lang string, source string, n_chars long", "doc_id long, text string, lang string, source string"])
def test_empty_tables(spark, scratch_dir, columns):
    assert through_all_stages(spark, spark.createDataFrame([], columns), scratch_dir, [])[1] == [0] * 5


def test_drawn_documents_are_those_of_the_mixture(spark):
    rng = random.Random(2)
    rows = [(k, "word " * rng.randint(0, 30), rng.choice(["en", "de", None]), rng.choice(["hot", "hot", "hot", "rare"])) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    want = {r["doc_id"]: (r["topic"], round(r["rate"], 9), r["copies"]) for r in mixing.mixture(docs).where("copies > 0").collect()}
    assert {r["doc_id"]: (r["topic"], round(r["rate"], 9), r["copies"]) for r in mixing.draw(docs).collect()} == want


def test_targets_that_contradict_each_other_give_a_warning(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "one"), (2, "c d", "de", "two")], "doc_id long, text string, lang string, source string")
    targets = {"lang": spark.createDataFrame([("en", 0.9), ("de", 0.1)], "lang string, share double"),
               "source": spark.createDataFrame([("one", 0.1), ("two", 0.9)], "source string, share double")}
    with pytest.warns(UserWarning, match="off by 0.8"):
        mixing.mixture(docs, targets)
