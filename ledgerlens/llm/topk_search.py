"""Exact top-k search over vectors by inner product, pruned with MaxScore.

Every component of a vector is a term, its value the term's weight, and a
shard of vectors keeps one posting column per term.  For a group of queries the
terms are ordered by the most they can add to a score.  The essential ones,
without which no vector of the shard can reach a query's k-th score, are
traversed for all vectors and queries of the group in one matrix product; the
others are probed only for vectors that can still compete.  The best of all
shards are merged by query.

Queries and vectors meet in blocks: each pair of a query block and a shard is
one row of work, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
GROUP_QUERIES = 64  # queries that are scored together; bounds the scores held at once
PROBED_TERMS = 8  # terms probed before vectors are dropped again


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of vectors: ids in ascending order and the padded weight matrix."""
    rows = rows.sort_values("vec_id")
    terms = max(map(len, rows["weights"]))
    weights = np.zeros((len(rows), terms), np.int64)
    for k, own in enumerate(rows["weights"]):
        weights[k, :len(own)] = own
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "terms": [terms], "weights": [weights.tobytes()]})


def _matrix(ids: bytes, terms: int, weights: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids_ = np.frombuffer(ids, np.int64)
    own = np.frombuffer(weights, np.int64).reshape(len(ids_), terms)
    return ids_, np.pad(own, ((0, 0), (0, width - terms)))


def max_score(queries: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of each query's ``k`` best vectors of a shard, ties to earlier vectors.

    ``queries`` has a row per query, ``postings`` a row per term and a column
    per vector; ``low`` and ``high`` bound each term's weights; ``own`` is the
    column that a query leaves out, -1 for none.
    """
    most = np.maximum(queries * low, queries * high)  # what each term adds at most
    order = np.argsort(-most.max(axis=0), kind="stable")
    queries, postings = queries[:, order], postings[order]
    rest = np.zeros((len(queries), len(order) + 1), queries.dtype)  # most that the terms from here on add
    rest[:, :-1] = np.cumsum(most[:, order[::-1]], axis=1)[:, ::-1]
    # The k-th score among some of the vectors is a lower bound of the k-th best; one more, as a query may be among them.
    known = queries @ (postings[:, ::4] if postings.shape[1] > 8 * k else postings)
    last = max(known.shape[1] - k - 1, 0)
    bar = np.partition(known, last, axis=1)[:, last]
    # Essential: all but the last terms that together add less than an eighth of the bar; with more of them left out, too many
    # vectors would have to be probed.
    spare = (rest < bar[:, None] / 8).all(axis=0)
    at = int(np.argmax(spare)) if spare.any() else len(order)
    scores = queries[:, :at] @ postings[:at]
    competes = scores + rest[:, at, None] >= bar[:, None]
    query, vector = np.unravel_index(np.flatnonzero(competes), competes.shape)
    scores = scores[query, vector]
    while at < len(order):
        terms = slice(at, at + PROBED_TERMS)
        scores = scores + (queries[query, terms] * postings[terms, vector].T).sum(axis=1)
        at = min(terms.stop, len(order))
        stays = scores + rest[query, at] >= bar[query]
        query, vector, scores = query[stays], vector[stays], scores[stays]
    others = vector != own[query]
    query, vector, scores = query[others], vector[others], scores[others]
    best = np.lexsort((-scores, query))
    asked = query[best]
    best = best[np.arange(len(best)) - np.searchsorted(asked, asked) < k]  # each query's first k
    return query[best], vector[best], scores[best]


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            width = max(row["terms"], row["q_terms"])
            ids, vectors = _matrix(row["ids"], row["terms"], row["weights"], width)
            q_ids, queries = _matrix(row["q_ids"], row["q_terms"], row["q_weights"], width)
            reach = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
            kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64  # whole numbers stay exact
            postings = np.ascontiguousarray(vectors.T.astype(kind))
            low, high = postings.min(axis=1), postings.max(axis=1)
            place = np.minimum(np.searchsorted(ids, q_ids), len(ids) - 1)
            own = np.where(ids[place] == q_ids, place, -1)
            for start in range(0, len(q_ids), GROUP_QUERIES):
                group = slice(start, start + GROUP_QUERIES)
                query, vector, scores = max_score(queries[group].astype(kind), postings, low, high, own[group], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (q_ids[group][query], ids[vector], scores.astype(np.int64))],
                    ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, is_query: Column, scale: float = 64.0, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    ``vectors`` has ``vec_id`` (long, unique) and ``embedding`` (array of
    numbers); ``is_query`` marks the rows to search for; a query never finds
    itself.  Components are scaled and rounded down to whole numbers.  Vectors
    that are null or hold a null or non-finite component, and rows without an
    id, take no part; a shorter vector counts as padded with zeros; of
    repeated rows one counts; ties go to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than ``k`` rows for a query if there are fewer vectors.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
                    F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("weights"))
            .dropDuplicates(["vec_id"]))
    total = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-total[0] // SHARD_VECTORS) or 1, -(-total[1] // BLOCK_QUERIES) or 1
    pack = "block long, ids binary, terms int, weights binary"
    packed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("block").applyInPandas(_packed, pack)
    asked = (rows.where("asks").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .groupBy("block").applyInPandas(_packed, pack).toDF("q_block", "q_ids", "q_terms", "q_weights"))
    work = (packed.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
            .join(asked, "q_block").repartition("block", "q_block"))
    found = work.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
