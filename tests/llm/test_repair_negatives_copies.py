"""Conversation repair, hard negatives and exact duplicates, compared with plain restatements.

All conversations and texts here are made up for the tests.
"""

from __future__ import annotations

import random
import sys
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import conversation_repair, exact_dedup, hard_negatives

sys.path.insert(0, str(Path(__file__).parent))
import brute

TURNS = "conv_id long, turn long, role string, text string"


def conversations(seed: int, count: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        roles = ["system"] * rng.choice([0, 0, 1]) + ["user", "assistant"] * rng.randrange(4)
        for turn, role in enumerate(roles):
            if rng.random() < 0.2:
                role = rng.choice(["user", "assistant", "system", "tool", None, "user"])
            text = rng.choice([f"Text {turn}.", f"Text {turn}.", "Same!", "Open", "Open ?\t\n", " \n", "", None, "A. b", "Ünï." + " " * 50])
            rows += [(conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def in_order(rows):
    """Turns without number first, then by number, role and digest of the text."""
    full = [(c, t, r or "", x or "") for c, t, r, x in rows]
    return sorted(full, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], brute.sha(r[3])))


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_equal_a_plain_search(spark, seed):
    rows = conversations(seed)
    rows += [(900, k, "user", f"Number {k}.") for k in range(60)]  # one long run
    rows += [(901, 0, "user", "long " * 200_000 + "."), (901, 1, "assistant", None)]
    table = spark.createDataFrame(rows, TURNS).repartition(7).withColumn("audit", F.lit("other")).withColumn("digest", F.lit(1))
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    found = {r["conv_id"]: tuple(r[c] for c in names) for r in conversation_repair.repair_summary(table).collect()}
    want = {c: brute.repair([r[1:] for r in own]) for c, own in groupby(in_order(rows), lambda r: r[0])}
    assert found == want


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Well?"), (1, 4, "assistant", ""), (2, 0, "assistant", "Yes."),
            (None, 0, "user", "No id."), (3, 0, "tool", "")]
    table = spark.createDataFrame(rows, TURNS)
    report = conversation_repair.repair_report(table)
    assert {r["conv_id"]: (r["gaps"], r["cost"], r["audit"]) for r in report.collect()} == {
        1: (1, 7, "KKRD"), 2: (0, 3, "IK"), None: (0, 3, "KI"), 3: (0, 4, "D")}
    repaired = {(r["conv_id"], r["place"]): (r["edit"], r["turn"], r["role"], r["text"])
                for r in conversation_repair.repaired_turns(table, report).collect()}
    assert repaired == {
        (1, 0): ("K", 0, "system", "Be kind."), (1, 1): ("K", 1, "user", "Hi."), (1, 2): ("R", 2, "assistant", "Well?"),
        (2, 0): ("I", None, "user", ""), (2, 1): ("K", 0, "assistant", "Yes."),
        (None, 0): ("K", 0, "user", "No id."), (None, 1): ("I", None, "assistant", "")}


def test_no_conversations(spark):
    assert conversation_repair.repair_summary(spark.createDataFrame([], TURNS)).isEmpty()


def test_long_runs_take_the_same_edits_as_their_parts():
    kind = ("u", "")
    cost, audit = conversation_repair.cheapest_edits([(kind, 5000)])
    assert (cost, audit) == conversation_repair.cheapest_edits([(kind, 1)] * 5000)
    assert cost == 7500 and len(audit) == 5000


def vectors(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 0.2) for _ in range(size)] for _ in range(6)]
    rows = [(k, rng.randrange(4), [x + rng.gauss(0, 0.1) for x in rng.choice(centers)]) for k in range(600)]
    rows += [(k, 1, [0.25] * size) for k in range(600, 700)]  # ties
    rows += [(k, 2, [0.0] * size) for k in range(700, 720)]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, [], [0.5]]
    return rows + [(k, 0, v) for k, v in enumerate(odd, 720)] + [(730, None, [0.1] * size), (740, 9, [0.3] * size)]


@pytest.mark.parametrize(("size", "part"), [(16, 50), (3, 4096)])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, size, part):
    monkeypatch.setattr(hard_negatives, "LIST_VECTORS", part)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "GROUP_CLUSTERS", 3)
    monkeypatch.setattr(hard_negatives, "STEP", 20)
    rows = vectors(size, size)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("other"))
    found = hard_negatives.mine_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
    names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    got = {tuple(r[c] for c in names) for r in found}
    assert got == brute.hard_negatives(rows, lambda i: i % 10 == 0) and len(got) == len(found)


def test_a_walk_ends_when_no_later_vector_can_gain():
    def packed(ids, weights, goals):
        import pandas as pd
        own = pd.DataFrame({"block": 0, "vec_id": ids, "label": [i % 2 for i in ids], "weights": weights, "goals": goals})
        return hard_negatives._packed(own).to_dict("records")[0]

    goal = [{"name": 0, "low": -hard_negatives.ANY, "high": hard_negatives.ANY}]
    cluster = hard_negatives.Cluster(packed([0, 2], [[100, 0], [100, 1]], [goal, goal]), True, 1)
    near, far = [[90, 0]] * hard_negatives.STEP, [[0, 90]] * hard_negatives.STEP
    bounds = cluster.bounds(hard_negatives._matrix(far + near).astype(float))
    assert bounds[-1] > 50 * bounds[0]
    cluster.walk(*hard_negatives._unpacked(packed(list(range(4, 4 + 2 * len(near))), far + near, [[]] * 2 * len(near))))
    assert cluster.need.tolist() == [9000, 9000]


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    for rows in (table, table.limit(0)):
        assert hard_negatives.mine_negatives(rows, F.col("vec_id") == 7).isEmpty()


def documents() -> list[tuple]:
    texts = ["same"] * 40 + [None, "", " ", "Same", "same ", "x" * 500_000, "x" * 500_000, *(f"own {k}" for k in range(30))]
    random.Random(5).shuffle(texts)
    return list(enumerate(texts, -3))


def written(spark, rows, path, mode="overwrite"):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.withColumn("digest", F.lit("other")).withColumn("copy", F.lit(1)).repartition(4).write.mode(mode).parquet(path)


def result(df):
    return sorted(tuple(r[c] for c in ("doc_id", "keep_id", "group_size", "kept", "text_sha256")) for r in df.collect())


def test_copies_over_several_runs(spark, scratch_dir):
    path, state = f"{scratch_dir}/documents", f"{scratch_dir}/state"
    rows = documents()
    written(spark, rows, path)
    assert result(exact_dedup.exact_duplicates(spark, path, state)) == brute.copies(rows)
    more = [(k + 500, text) for k, text in rows[::3]] + [(900, "new")]
    written(spark, more, path, "append")
    assert result(exact_dedup.exact_duplicates(spark, path, state)) == brute.copies(rows + more)
    assert result(exact_dedup.exact_duplicates(spark, path, state)) == brute.copies(rows + more)


def test_different_texts_of_one_digest_stay_apart(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2)))
    rows = [(k, f"text {k % 400}") for k in range(900)]
    written(spark, rows, f"{scratch_dir}/documents")
    found = result(exact_dedup.exact_duplicates(spark, f"{scratch_dir}/documents", f"{scratch_dir}/state"))
    assert [r[:4] for r in found] == [r[:4] for r in brute.copies(rows)]


def test_repeated_rows_and_missing_ids(spark, scratch_dir):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "A")]
    written(spark, rows, f"{scratch_dir}/documents")
    found = exact_dedup.exact_duplicates(spark, f"{scratch_dir}/documents", f"{scratch_dir}/state", F.lower).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 1, True), (2, 4, False), (2, 4, False), (2, 4, False), (2, 4, True)]


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents")
    assert exact_dedup.exact_duplicates(spark, f"{scratch_dir}/documents", f"{scratch_dir}/state").isEmpty()
