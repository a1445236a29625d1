"""Hard negatives for contrastive training, mined exactly with lists that clustered anchors share.

Anchors that point in similar directions form a cluster.  All that is known of
a member is that it lies within the cluster's spread around its center, which
bounds every vector's inner product with any member from above.  For each
cluster a list of vectors is sorted by that bound once.  Every member walks
the list and stops as soon as the bound certifies that no later vector can
enter its result.

The first walk finds each anchor's positives, its best vectors of the same label.
The second finds, for every positive, the best vectors of other labels whose
score lies within a share of the positive's.  Vectors are cut into lists and
lists are dealt into lanes.  A task walks a group of clusters along one lane and
holds one list at a time; the best of all lanes are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialise

LIST_VECTORS = 4096
CLUSTER_ANCHORS = 256
CENTERS = 1024  # most centers; larger clusters are split
SAMPLED = 32  # anchors a center from which the centers are placed; all anchors are then assigned
STEP = 512  # vectors of a list that the members still walking take at once
GROUP_CLUSTERS = 16  # clusters that take each list together, so that it is sent once for all of them
ANY = 1 << 62

PACKED = "block long, ids binary, labels binary, terms int, form string, weights binary, goals binary"


def _matrix(weights: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones are padded with zeros."""
    found = np.zeros((len(weights), max(map(len, weights), default=0)), np.int64)
    for k, own in enumerate(weights):
        found[k, :len(own)] = own
    return found


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of vectors: ids, labels, weights and, for anchors, their goals."""
    weights = _matrix(rows["weights"])
    goals = [(k, g["name"], g["low"], g["high"]) for k, own in enumerate(rows["goals"]) for g in own]
    form = np.result_type(*(np.min_scalar_type(x) for x in (weights.min(initial=-1), weights.max(initial=0))))
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "labels": [rows["label"].to_numpy(np.int64).tobytes()], "terms": [weights.shape[1]], "form": [form.str],
                         "weights": [weights.astype(form).tobytes()], "goals": [np.array(goals, np.int64).tobytes()]})


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    weights = np.frombuffer(row["weights"], row["form"]).reshape(len(ids), row["terms"])
    return ids, np.frombuffer(row["labels"], np.int64), weights.astype(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1; those of length 0 stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def place_centers(sample: np.ndarray, count: int, sweeps: int = 5) -> np.ndarray:
    """Directions of ``count`` clusters of a sample, by k-means on the angle."""
    units = _unit(sample.astype(np.float64))
    centers = units[:count]
    for _ in range(sweeps):
        sums = np.zeros_like(centers)
        np.add.at(sums, np.argmax(units @ centers.T, axis=1), units)
        centers = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centers)
    return centers


class Cluster:
    """Anchors that point in similar directions, with the best vectors found so far for each of their goals.

    A goal has a name and bounds: its result is the ``k`` highest scores from ``low`` to ``high``.
    """

    def __init__(self, row: dict, same_label: bool, k: int):
        self.ids, self.labels, self.weights = _unpacked(row)
        self.owners, self.names, self.low, self.high = np.frombuffer(row["goals"], np.int64).reshape(-1, 4).T
        self.same_label, self.k = same_label, k
        self.need = self.low.copy()  # least score that still enters a goal's result
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.owners)  # scores and ids
        self.most = np.full(len(self.ids), -ANY)
        np.maximum.at(self.most, self.owners, self.high)
        self.lengths = np.linalg.norm(self.weights.astype(np.float64), axis=1)
        units = _unit(self.weights.astype(np.float64))
        self.center = _unit(units.sum(axis=0, keepdims=True))[0]
        self.spread = np.arccos(np.clip(units @ self.center, -1, 1)).max()

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Most that each vector's inner product with a member can be, for a member of length 1."""
        lengths = np.linalg.norm(vectors, axis=1)
        terms = min(len(self.center), vectors.shape[1])
        cosines = vectors[:, :terms] @ self.center[:terms] / np.where(lengths > 0, lengths, 1)
        apart = np.arccos(np.clip(cosines, -1, 1)) - self.spread
        return lengths * np.cos(np.maximum(apart - 1e-6, 0)) * (1 + 1e-9)  # with room for rounding

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Sort a list of vectors by bound and walk it until no member can gain."""
        bounds = self.bounds(vectors.astype(np.float64))
        order = np.argsort(-bounds, kind="stable")
        terms = min(vectors.shape[1], self.weights.shape[1])
        reach = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.weights).max(initial=0)) * max(terms, 1)
        form = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64  # whole numbers stay exact
        members, vectors = self.weights[:, :terms].astype(form), vectors[:, :terms].astype(form)
        for at in range(0, len(order), STEP):
            least = np.full(len(members), ANY)
            np.minimum.at(least, self.owners, self.need)
            walking = np.flatnonzero(self.lengths * bounds[order[at]] + 1e-6 >= least)
            if not len(walking):
                return
            part = order[at:at + STEP]
            scores = members[walking] @ vectors[part].T
            fits = ((scores >= least[walking, None]) & (scores <= self.most[walking, None])
                    & ((labels[part] == self.labels[walking, None]) == self.same_label) & (ids[part] != self.ids[walking, None]))
            place = np.full(len(members), -1)
            place[walking[fits.any(axis=1)]] = np.flatnonzero(fits.any(axis=1))
            for goal in np.flatnonzero(place[self.owners] >= 0):
                row = place[self.owners[goal]]
                self._gain(goal, scores[row, fits[row]].astype(np.int64), ids[part[fits[row]]])

    def _gain(self, goal: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.need[goal]) & (scores <= self.high[goal])
        if fits.any():
            scores, ids = (np.concatenate(pair) for pair in zip(self.best[goal], (scores[fits], ids[fits]), strict=True))
            first = np.lexsort((ids, -scores))[:self.k]
            self.best[goal] = scores[first], ids[first]
            if len(first) == self.k:
                self.need[goal] = scores[first[-1]]

    def found(self) -> pa.RecordBatch:
        sizes = [len(ids) for _, ids in self.best]
        scores, ids = (np.concatenate([own[c] for own in self.best]) for c in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (np.repeat(self.ids[self.owners], sizes), np.repeat(self.names, sizes), ids, scores)],
            ["anchor_id", "goal", "vec_id", "score"])


def _walks(batches: Iterable[pa.RecordBatch], same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    """Walk every group of clusters, which come first, along the lists of its lane."""
    at, clusters = None, []
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            if at != (row["of"], row["lane"]):
                yield from (c.found() for c in clusters)
                at, clusters = (row["of"], row["lane"]), []
            if row["is_list"]:
                own = _unpacked(row)
                for cluster in clusters:
                    cluster.walk(*own)
            else:
                clusters.append(Cluster(row, same_label, k))
    yield from (c.found() for c in clusters)


def _search(anchors: DataFrame, lists: DataFrame, groups: int, lanes: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors for every goal of the anchors, with their ``rank``."""
    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    heads = (anchors.groupBy("block").applyInPandas(_packed, PACKED)
             .select(F.lit(False).alias("is_list"), F.floor(F.col("block") / GROUP_CLUSTERS).cast("int").alias("of"),
                     each(lanes).alias("lane"), "*"))
    rest = lists.select(F.lit(True).alias("is_list"), each(groups).alias("of"), (F.col("block") % lanes).cast("int").alias("lane"), "*")
    work = heads.union(rest).repartition("of", "lane").sortWithinPartitions("of", "lane", "is_list")
    found = work.mapInArrow(lambda batches: _walks(batches, same_label, k), "anchor_id long, goal long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _clustered(anchors: DataFrame) -> tuple[DataFrame, int]:
    """Anchors with the number of their cluster's ``block``, and the number of blocks.

    The centers are placed by a sample of at most ``SAMPLED * CENTERS`` anchors.
    Every anchor joins the nearest center, and large clusters are split.
    """
    count = min(-(-anchors.count() // CLUSTER_ANCHORS), CENTERS)
    if not count:
        return anchors.withColumn("block", F.lit(0).cast("long")), 1
    sample = anchors.select("weights").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED * count).toPandas()
    centers = place_centers(_matrix(sample["weights"]), count)

    def assign(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            units = _matrix(part["weights"])
            terms = min(units.shape[1], centers.shape[1])
            yield part[["vec_id"]].assign(cluster=np.argmax(units[:, :terms] @ centers[:, :terms].T, axis=1))

    near = materialise(anchors.select("vec_id", "weights").mapInPandas(assign, "vec_id long, cluster long"))
    blocks, first = [], 0
    for cluster, size in sorted(near.groupBy("cluster").count().collect()):  # at most a row per center
        parts = -(-size // CLUSTER_ANCHORS)
        blocks.append((cluster, first, parts))
        first += parts
    places = anchors.sparkSession.createDataFrame(blocks, "cluster long, first long, parts long")
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")
    return anchors.join(near.join(F.broadcast(places), "cluster").select("vec_id", block.alias("block")), "vec_id"), first


def _share(score: Column, percent: int) -> Column:
    """``percent`` of a whole number, rounded down."""
    return ((score * percent - F.pmod(score * percent, F.lit(100))) / 100).cast("long")


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: float = 256.0, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the hardest vectors of other labels that are not too close.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``
    (whole number); ``is_anchor`` marks the anchors.  Components are scaled and
    rounded down to whole numbers; a score is the inner product with the anchor, and ties go
    to the smaller id.  An anchor's positives are its best other vectors of the
    same label.  Their negatives score between ``low`` and ``high`` percent of the positive.

    Rows without id or label, and vectors that are null or hold a null or
    non-finite component, take no part; a shorter vector counts as padded with
    zeros; of rows with one id the least counts.  An empty table, or one
    without anchors, gives an empty result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.col("label").cast("long").alias("label"), F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("weights"),
                F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("own"))
            .groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*"))
    goal = "array<struct<name: long, low: long, high: long>>"
    shards = -(-rows.count() // LIST_VECTORS) or 1
    lanes = math.isqrt(shards - 1) + 1  # as many lists a lane as lanes
    lists = materialise(rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("goals", F.array().cast(goal))
                        .groupBy("block").applyInPandas(_packed, PACKED))
    anchors, blocks = _clustered(rows.where("asks").drop("asks"))
    anchors, groups = materialise(anchors), -(-blocks // GROUP_CLUSTERS)

    every = F.array(F.struct(F.lit(0).alias("name"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))).cast(goal)
    best = materialise(_search(anchors.withColumn("goals", every), lists, groups, lanes, True, positives)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    goals = (best.select("anchor_id", F.struct(F.col("positive_id").alias("name"), (-_share(-score, low)).alias("low"),
                                               _share(score, high).alias("high")).alias("goal"))
             .where("goal.low <= goal.high").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("goal").alias("goals")))
    found = _search(anchors.join(goals, "vec_id"), lists, groups, lanes, False, negatives)
    return (found.select("anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score")).join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
