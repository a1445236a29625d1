"""Corpus operators with exact results, compared with plain restatements on small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, license_scan, near_dedup, substring_dedup, token_counts, topk_search, url_filter

sys.path.insert(0, str(Path(__file__).parent))
import brute

DOCS = "doc_id long, text string"


def corpus(seed: int, vocabulary: int = 60, count: int = 60) -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, shared passages, odd white space, nulls and one long text."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(vocabulary)] + ["Über", "ÜBER", "naïve,", "X-1"]
    passage = [rng.choice(words) for _ in range(45)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One  two", "...", " ", "a b c d"]
    while len(texts) < count:
        own = [rng.choice(words) for _ in range(rng.choice([3, 12, 19, 20, 21, 40, 90]))]
        kind = rng.random()
        if kind < 0.3:
            own[rng.randrange(len(own)):0] = passage[:rng.choice([9, 10, 19, 20, 45])]
        elif kind < 0.6 and texts[-1]:
            own = texts[-1].split(" ")
            if rng.random() < 0.7:
                own[rng.randrange(len(own))] = "changed"
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    texts.append(" ".join(rng.choice(words) for _ in range(20_000)))
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


def clashing(df):
    """The table with further columns named like those that the operators make."""
    for name in ("n_words", "begins", "ends", "component_id", "n_shingles", "term", "start", "digest", "score", "weight"):
        df = df.withColumn(name, F.lit("other"))
    return df


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_contamination_equals_plain_search(spark, seed):
    docs = corpus(seed)
    items = [(k, t if t is None or len(t) < 2000 else t[:300]) for k, t in docs[::7]] + [(900, "w1"), (901, None), (902, "w1")]
    found = decontamination.contamination(clashing(spark.createDataFrame(docs, DOCS)),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert by_id(found, "n_words", "n_hit", "n_items", "items_sha256") == brute.contamination(docs, items)


def test_proximity_matches(spark):
    item = [(1, "alpha beta gamma")]
    docs = [(1, "x alpha beta gamma y"), (2, "x gamma, alpha BETA y"), (3, "alpha x x x x x x x x x x x beta gamma")]
    found = decontamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(item, "item_id long, text string"))
    assert by_id(found, "n_hit", "n_near") == {1: (3, 0), 2: (0, 1), 3: (0, 0)}


def test_anchor_terms_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_TERMS", 5)
    docs = corpus(3)
    items = [(k, t) for k, t in docs[::9] if t and len(t) < 2000]
    found = decontamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert by_id(found, "n_words", "n_hit", "n_items", "items_sha256") == brute.contamination(docs, items)


@pytest.mark.parametrize("block", [2_000_000, 100])
def test_repeated_passages_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(substring_dedup, "BLOCK_PHRASES", block)
    docs = corpus(4)
    found = substring_dedup.removal_report(clashing(spark.createDataFrame(docs, DOCS).repartition(5)))
    assert by_id(found, "n_words", "n_removed", "kept_sha256") == brute.repeats(docs)


def test_cut_texts_keep_the_words_that_stay(spark):
    docs = corpus(5)
    cut = by_id(substring_dedup.remove_repeats(clashing(spark.createDataFrame(docs, DOCS))), "text", "begins")
    report = brute.repeats(docs)
    for doc, text in docs:
        assert cut[doc][1] == "other"
        assert brute.sha(" ".join(brute.RUN.findall(cut[doc][0] or ""))) == report[doc][2]
        if not report[doc][1]:
            assert cut[doc][0] == text


@pytest.mark.parametrize("seed", [6, 7])
def test_near_duplicates_equal_all_pairs(spark, seed):
    docs = corpus(seed, vocabulary=2000, count=150)
    found = near_dedup.near_duplicates(clashing(spark.createDataFrame(docs, DOCS)), shingle_words=3, similarity=0.85)
    assert by_id(found, "n_shingles", "component_id") == brute.near_duplicates(docs)


def test_large_group_of_near_copies_stays_one(spark):
    rng = random.Random(8)
    base = [f"b{k}" for k in range(200)]
    docs = [(0, " ".join(base))]
    for k in range(1, 400):
        own = list(base)
        own[rng.randrange(200)] = f"new{k}"
        docs.append((k, " ".join(own)))
    docs += [(k, " ".join(f"o{k}x{j}" for j in range(50))) for k in range(400, 420)]
    found = near_dedup.near_duplicates(spark.createDataFrame(docs, DOCS), shingle_words=3, similarity=0.85, node_docs=20)
    groups = by_id(found, "component_id", "kept")
    assert all(groups[k] == (0, k == 0) for k in range(400))
    assert all(groups[k] == (k, True) for k in range(400, 420))


def test_pairs_in_a_large_family_of_form_letters(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 60)
    form = [f"f{k}" for k in range(200)]
    docs = []
    for k in range(0, 1200, 2):  # 0.7 alike, but 0.86 within a pair
        own = [f"p{k}x{j}" for j in range(40)]
        docs += [(k, " ".join(form + own)), (k + 1, " ".join([*form, *own[:-18], *(f"q{k}x{j}" for j in range(18))]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(docs, DOCS), shingle_words=3, similarity=0.85, node_docs=5)
    groups = by_id(found, "component_id")
    assert sum(groups[k + 1] == (k,) for k in range(0, 1200, 2)) >= 597


@pytest.mark.parametrize("size", [1, 30, 1000, 20_000])
def test_signatures_tell_similarities(size):
    rng = np.random.default_rng(size)
    shared, own, other = (np.unique(rng.integers(0, 1 << 64, n, np.uint64)) for n in (8 * size, size, size))
    one, two = (near_dedup.signature(np.union1d(shared, x)) for x in (own, other))
    found = near_dedup.similarities(one, np.stack([one, two, near_dedup.signature(own)]))
    assert found[0] == 1
    assert abs(found[1] - 0.8) < 0.071
    assert abs(found[2] - 1 / 9) < 0.071


def test_template_pages_are_told_apart_by_their_signatures():
    """Made-up pages that are 0.7 alike: nearly none of them has to be read again to rule out a link at 0.85."""
    form = [f"f{k}" for k in range(200)]
    pages = [" ".join([*form, *(f"p{k}x{j}" for j in range(40))]).encode() for k in range(300)]
    signatures = np.stack([near_dedup.signature(near_dedup.shingle_set(page, 3)) for page in pages])
    assert max(near_dedup.similarities(signatures[k], signatures[k + 1:]).max() for k in range(299)) < 0.78


def test_shared_shingles_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(near_dedup, "SLICE", 50)
    rng = random.Random(9)
    sets = [near_dedup.shingle_set(" ".join(rng.choices("abcdef", k=n)).encode(), 3) for n in (0, 1, 40, 200, 300)]
    both = near_dedup.overlaps(sets)
    assert all(both[a, b] == len({*sets[a].tolist()} & {*sets[b].tolist()}) for a in range(5) for b in range(5) if a != b)


def test_components_of_a_chain(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(5, 100), (100, 101)]
    found = near_dedup.components(spark.createDataFrame(links, "a long, b long"))
    assert by_id(found, "component_id") == {k: (10,) for k in range(11, 61)} | {100: (5,), 101: (5,)}


def test_license_phrases_and_names(spark):
    docs = [(1, "Under CC-BY, or cc by."), (2, "GNU General Public License, version 3."), (3, None), (4, "accc by bye"),
            (5, "All\nrights  reserved all rights reserved"), (6, "Released under the MIT License."), (7, "")]
    found = license_scan.scan_licenses(clashing(spark.createDataFrame(docs, DOCS)))
    assert by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels") == brute.base_phrases(docs, license_scan.PHRASES)
    labels = by_id(found, "labels")
    assert labels[6] == ("mit",) and labels[3] == labels[7] == ("",) and labels[2] == ("gpl,gpl-3",)


@pytest.mark.parametrize(("text", "labels"), [
    ("Creative Commons Attribution 4.0 International License", {"cc-by-4.0"}),
    ("Creative Commons Attribution-ShareAlike License", {"cc-by-sa"}),
    ("Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported", {"cc-by-nc-nd-3.0"}),
    ("under GPLv2 or GPLv3", {"gpl-2", "gpl-3"}), ("LGPLv2.1+", {"lgpl-2.1"}),
    ("SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}), ("SPDX-License-Identifier: MIT", {"mit"}),
    ("Apache-2.0 OR MIT", {"apache-2.0", "mit"}), ("SPDX-License-Identifier: ISC", {"isc"}), ("Kaffee mit Milch", set()),
    ("Copyright © 2020 Example", {"copyright"}), ("Copyright ©2020 Example", {"copyright"}), ("© 2020 Example", {"copyright"}),
])
def test_common_license_forms(text, labels):
    assert {f.label for f in license_scan.detect(license_scan.WORD.findall(text.encode().lower()))} == labels


def test_contained_detections_are_suppressed():
    found = license_scan.detect(b"gnu lesser general public license version 2 1 applies".split())
    assert [(f.label, f.first, f.last) for f in found] == [("lgpl-2.1", 1, 7)]


def test_many_detections_in_a_long_text():
    words = b"gpl version 2 license under the gpl ".split() * 30_000
    found = license_scan.detect(words)
    assert len(found) == 60_000 and found[-1] == ("gpl", 2, len(words) - 1, len(words) - 1)


def test_url_verdicts(spark):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
            "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
            "http://net": ("net", "", None, "allow"), "http://subnet/": ("subnet", "/", None, "allow"),
            "https://x.example.com/de/#a": ("x.example.com", "/de/", "example.com/de/", "block"),
            "https://example.com/de": ("example.com", "/de", None, "allow"),
            "https://best-casino.example.com/": ("best-casino.example.com", "/", None, "block"),
            "https://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
            "http://" + "a." * 5000 + "net/": ("a." * 5000 + "net", "/", "net/", "block")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    found = {r["page_id"]: tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_digest_collisions_are_settled_by_the_string(monkeypatch, scratch_dir):
    monkeypatch.setattr(url_filter, "xxh64_intdigest", lambda key: 7)
    stored = url_filter.RuleArray(url_filter.write_rules(scratch_dir, {("a", "/"): "block", ("b", "/"): "allow"}, []))
    assert stored.find(["a/", "b/", "c/"]) == ["block", "allow", None]


@pytest.mark.parametrize("size", [64, 3])
def test_top_matches_equal_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(topk_search, "SHARD_VECTORS", 90)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 10)
    rng = random.Random(size)
    vectors = [(k, [rng.gauss(0, 0.2) for _ in range(size)]) for k in range(500)]
    vectors += [(k, [0.5] * size) for k in range(500, 560)]  # ties
    vectors += [(560, None), (561, [None] * size), (562, [float("nan")] * size), (563, [float("inf")] * size), (580, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    found: dict = {}
    for r in sorted(topk_search.top_matches(table, F.col("vec_id") % 20 == 0).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute.top_matches(vectors)
    want[580] = [(k, 0) for k in range(20)]
    assert {q: v for q, v in found.items()} == want


@pytest.mark.parametrize("kind", [np.float32, np.int64])
@pytest.mark.parametrize("count", [1, 5, 60, 900])
def test_best_matches_of_a_group_of_queries(kind, count):
    """Weights fade from term to term, so that the last terms are probed for few vectors; many scores are equal."""
    rng = np.random.default_rng(count)
    spread = np.array([60, 60, 60, 40, 30, 20, 9, 4, 2, 1, 1, 1, 1, 0, 0, 0, 1, 0, 1, 1])
    vectors = rng.integers(-spread, spread + 1, (count, len(spread)))
    vectors[::3] = vectors[0]
    own = np.array([0, count - 1, -1, -1])
    queries = np.concatenate([vectors[own[:2]], rng.integers(-spread, spread + 1, (1, len(spread))), np.zeros((1, len(spread)), int)])
    postings = np.ascontiguousarray(vectors.T.astype(kind))
    found = topk_search.max_score(queries.astype(kind), postings, postings.min(axis=1), postings.max(axis=1), own, 5)
    want = []
    for k, scores in enumerate((queries @ vectors.T).tolist()):
        others = sorted((-score, v) for v, score in enumerate(scores) if v != own[k])
        want += [(k, v, -score) for score, v in others[:5]]
    assert list(zip(*(c.tolist() for c in found), strict=True)) == want


def test_token_counts_and_cache(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    plain = Tokenizer.from_file(file)
    docs = corpus(9) + [(900, "a<|endoftext|> b  <|endoftext|>"), (901, "it's  12 été \U0001f600 ​\u0085x\n\n y "), (902, "repeat"), (903, "repeat")]
    table, cache = clashing(spark.createDataFrame(docs, DOCS)), f"{scratch_dir}/counts"
    want = {d: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for d, t in docs}
    assert by_id(token_counts.count_tokens(table, file, cache), "n_bytes", "n_tokens") == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t in docs})
    more = table.select(*DOCS.replace(" long", "").replace(" string", "").split(", ")).union(spark.createDataFrame([(999, "new text")], DOCS))
    assert by_id(token_counts.count_tokens(more, file, cache), "n_tokens")[999] == (2,)
    assert spark.read.parquet(cache).count() == stored + 1


def test_a_million_spaces_are_counted():
    from tokenizers import Tokenizer

    spec = Path(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json").read_text(encoding="utf-8")
    text = "one" + " " * 1_500_000 + "two"
    assert token_counts.token_counter(spec)(text) == len(Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids)


def test_other_tokenizer_files_run_in_their_library():
    from tokenizers import Tokenizer

    file = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    count = token_counts.token_counter(Path(file).read_text(encoding="utf-8"))
    text = "Some WORDS here, 12 of them"
    assert count(text) == len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)
