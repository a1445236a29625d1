"""Language ID, quality scores and mixing: held-out accuracy, targets met, and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, license_scan, mixing, near_dedup, quality, substring_dedup, topk_search, url_filter

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["éo", "ça", "que", "eau"]}
ODD_TEXTS = [None, "", " ", "123 !!", "中"]


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, sentence(rng, lang, rng.randint(3, 60)), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("other"))
    learned = language_id.learn_filters(docs.where("doc_id < 200"))
    found = {r["doc_id"]: r for r in language_id.identify(docs.where("doc_id >= 200"), learned).collect()}
    right = [found[k]["lang_pred"] == lang for k, _, lang in rows if k >= 200]
    assert len(right) == 100 and np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_more_than_64_languages(spark):
    rng = random.Random(4)
    sounds = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(5)] for k in range(130)}
    rows = [(9 * k + j, " ".join("".join(rng.choices(parts, k=2)) for _ in range(40)), lang)
            for k, (lang, parts) in enumerate(sounds.items()) for j in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.learn_filters(docs)).collect()}
    assert found == {doc: lang for doc, _, lang in rows}


def test_texts_without_letters_have_no_language(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(k, t, "aa") for k, t in enumerate(ODD_TEXTS)], schema)
    learned = language_id.learn_filters(docs.union(spark.createDataFrame([(9, "kalo mitu", "aa"), (10, "x", None)], schema)))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, learned).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "und", 4: "aa"}
    kept = language_id.keep_identified(docs, learned)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [4]
    none = language_id.learn_filters(docs.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(docs, none).collect()} == {"und"}


def test_texts_unlike_all_learned_ones_keep_their_language(spark):
    schema = "doc_id long, text string, lang string"
    learned = language_id.learn_filters(spark.createDataFrame([(1, "kalo mitu", "aa"), (2, "schung eitver", "bb")], schema))
    docs = spark.createDataFrame([(3, "中文", "zz"), (4, "中文", None), (5, "kalo mitu", "zz")], schema)
    assert {r["doc_id"]: r["lang"] for r in language_id.keep_identified(docs, learned).collect()} == {3: "zz", 5: "aa"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    texts = [(k, sentence(rng, "aa", 50) if k % 4 else " | ".join(["!!! $$$"] * 30) + sentence(rng, "aa", 9)) for k in range(400)]
    docs = spark.createDataFrame(texts + [(400 + k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)] + [(1000, 1), (5, None)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs.withColumn("label", F.lit(3)), labels).collect()}
    assert len(scores) == 405 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k % 4 > 0) for k in range(300, 400)]) > 0.95


def test_quality_without_labels_is_even(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    found = quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, label int")).collect()
    assert {r["score"] for r in found} == {0.5}


def test_isotonic_values_do_not_fall():
    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1, 3, 1])).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, "word " * rng.randint(1, 40), "en" if rng.random() < 0.8 else "de", "hot" if rng.random() < 0.6 else f"s{k % 3}")
            for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("rate", F.lit("other"))
    targets = {"lang": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double"),
               "source": spark.createDataFrame([("hot", 0.25), ("s0", 0.25), ("s1", 0.25), ("s2", 0.25)], "source string, share double")}
    mix = mixing.mixture(docs, targets).toPandas()
    assert len(mix) == 3000
    for margin, shares in targets.items():
        for value, share in shares.collect():
            own = mix[mix[margin] == value]
            assert (own.rate * own.n_tokens).sum() / mix.n_tokens.sum() == pytest.approx(share, abs=0.002)
            assert (own.copies * own.n_tokens).sum() / mix.n_tokens.sum() == pytest.approx(share, abs=0.03)


def test_mixture_of_odd_rows(spark):
    rows = [(k, t, None, None) for k, t in enumerate([*ODD_TEXTS, "same text", "same text"])]
    mix = {r["doc_id"]: r for r in mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(mix) == 7 and mix[0]["rate"] == mix[1]["rate"] == mix[2]["rate"] == 0 and mix[5]["rate"] == pytest.approx(1)


def test_operators_on_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    for found in (decontamination.contamination(docs, items), substring_dedup.removal_report(docs), substring_dedup.remove_repeats(docs),
                  near_dedup.near_duplicates(docs), near_dedup.drop_near_duplicates(docs), license_scan.scan_licenses(docs),
                  topk_search.top_matches(vectors, F.col("vec_id") % 20 == 0), url_filter.judge_urls(pages, {}), mixing.mixture(docs),
                  quality.quality_scores(docs, docs.select("doc_id", F.lit(1).alias("label")))):
        assert found.collect() == []


def test_rows_without_an_id_or_repeated(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (7, text), (9, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, text), (None, text)], "item_id long, text string")
    hits = decontamination.contamination(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"]) for r in hits) == [(0, 0), (4, 60), (4, 60), (7, 60), (9, 0)]
    cut = substring_dedup.removal_report(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in cut) == [(0, 0), (4, 0), (4, 0), (7, 60), (9, 0)]
    near = near_dedup.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in near) == [(4, 4), (4, 4), (7, 4), (9, 9)]
    assert near_dedup.drop_near_duplicates(docs).count() == 4
