"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct word shingles.  Documents with equal sets
are one class from the start, and one representative of each class enters the
join.  In each of several independent trees a node's documents are branched
by their minwise token under that node's permutation: similar sets choose the
same token with a probability equal to their similarity.  A node that is small
enough is compared exhaustively, a larger one is branched again.  Links are
confirmed on the full sets, and the components of the linked documents are
found by alternating star steps on the link table.

A large group of near copies may share every token of a path.  Such a node is
first compared in parts, drawn anew in every tree, which joins most copies
into one component.  Then all documents of the node that are still in
different components are compared, block by block.  Only one-byte signatures
meet there.  They tell pages of one template from near copies well enough that
few texts have to be read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlens.llm.text import byte_texts, key_groups, phrase_hashes, word_hashes
from ledgerlens.session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999  # least chance to find a pair that is just similar enough, however crowded its nodes are
DEPTH = 3
BINS = 512  # equal parts of the hash range; the least shingle of each gives a byte of the signature
NODE_DOCS = 100
BLOCK_DOCS = 1000  # documents of a crowded node whose signatures are compared with those of another block at once
TEXTS = 200  # texts that are confirmed together
SLICE = 1 << 15  # shingles hashed at once


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, without words there is none."""
    found = word_hashes(text.lower().split())
    return np.unique(phrase_hashes(found, min(words, len(found)))) if len(found) else found


def signature(shingles: np.ndarray) -> np.ndarray:
    """A byte from the least shingle of each bin, 0 where a bin has none; ``shingles`` are sorted."""
    edges = np.arange(BINS, dtype=np.uint64) * np.uint64((1 << 64) // BINS)
    first = np.searchsorted(shingles, edges)
    held = np.diff(first, append=len(shingles)) > 0
    out = np.zeros(BINS, np.uint8)
    out[held] = shingles[first[held]] % np.uint64(255) + np.uint64(1)
    return out


def similarities(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a signature to each of the others, over the bins that either of the two fills."""
    filled = np.count_nonzero(others | one, axis=1)
    return 1 - np.count_nonzero(others != one, axis=1) / np.maximum(filled, 1)


def _sketches(batches: Iterable[pa.RecordBatch], words: int, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, tokens, signatures = [], [], [], []
        for text in byte_texts(batch.column(1)):
            own = shingle_set(text or b"", words)
            sizes.append(len(own))
            sets.append(xxh3_128_digest(own.tobytes()) if len(own) else None)
            least = np.full(len(keys), np.iinfo(np.uint64).max, np.uint64)
            for at in range(0, len(own), SLICE):
                np.minimum(least, ((own[at:at + SLICE, None] ^ keys) * keys).min(axis=0), out=least)
            tokens.append((least >> np.uint64(32)).astype(np.uint32).tobytes() if len(own) else None)
            signatures.append(signature(own).tobytes() if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(tokens, pa.binary()),
             pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "tokens", "signature"])


def _alike(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Of each node, the documents whose signatures are similar enough to one of another label."""
    found: list[list[int]] = []
    for group in key_groups(batches):
        docs, first = np.unique(group.column(1).to_numpy(), return_index=True)
        labels = group.column(2).to_numpy()[first]
        if labels.min() == labels.max():
            continue
        signatures = np.frombuffer(b"".join(group.column(3).to_pylist()), np.uint8).reshape(group.num_rows, -1)[first]
        close = np.zeros((len(docs), len(docs)), bool)
        for k in range(len(docs) - 1):
            close[k, k + 1:] = (similarities(signatures[k], signatures[k + 1:]) >= least) & (labels[k + 1:] != labels[k])
        close |= close.T
        some = np.flatnonzero(close.any(axis=0))
        if len(some) <= TEXTS:
            found += [docs[some].tolist()] if len(some) else []
        else:
            some = some[np.argsort(labels[some], kind="stable")]
            parts = [some[at:at + TEXTS // 2] for at in range(0, len(some), TEXTS // 2)]
            for k, one in enumerate(parts):
                for other in parts[k:]:
                    pairs = close[np.ix_(one, other)]
                    if pairs.any():
                        found.append(np.union1d(docs[one[pairs.any(axis=1)]], docs[other[pairs.any(axis=0)]]).tolist())
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["members"])
            found = []
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["members"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sorted sets share, counted in slices of the hash range."""
    both = np.zeros((len(sets), len(sets)), np.int64)
    slices = sum(map(len, sets)) // SLICE + 1
    edges = np.array([k * ((1 << 64) // slices) for k in range(1, slices)], np.uint64)
    cuts = [[0, *np.searchsorted(s, edges).tolist(), len(s)] for s in sets]
    for k in range(slices):
        parts = [s[c[k]:c[k + 1]] for s, c in zip(sets, cuts, strict=True)]
        _, places, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = counts > 1
        held = shared[places]
        table = np.zeros((len(sets), np.count_nonzero(shared)), np.float32)
        table[np.repeat(np.arange(len(sets)), [len(x) for x in parts])[held], (np.cumsum(shared) - 1)[places[held]]] = 1
        both += (table @ table.T).astype(np.int64)
    return both


def _confirmed(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links (later document, first document of its part) that span the confirmed links of each group."""
    for group in key_groups(batches):
        docs = np.array(group.column(1).to_pylist(), np.int64)
        order = np.argsort(docs)
        texts = byte_texts(group.column(2).combine_chunks())
        sets = [shingle_set(texts[k], words) for k in order]
        docs, head = docs[order], list(range(len(order)))
        sizes, both = np.array([len(x) for x in sets]), overlaps(sets)
        alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
        for a, b in np.argwhere(np.triu(alike, 1)).tolist():
            low, high = sorted((head[a], head[b]))
            if low != high:
                head = [low if x == high else x for x in head]
        linked = [k for k in range(len(docs)) if head[k] != k]
        if linked:
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[linked]), pa.array(docs[[head[k] for k in linked]])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (longs ``a`` and ``b``, in any order).

    Large-star and small-star steps alternate until the link table, which
    stays distributed, no longer changes.  Returns ``doc_id``, ``component_id``.
    """
    def ordered(table: DataFrame) -> DataFrame:
        return table.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now = materialise(ordered(links))
    before, after = None, state(now)
    while before != after and after[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select("b", "low").union(least.select("a", "low")).toDF("a", "b")
        now = materialise(ordered(small))
        before, after = after, state(now)
    return now.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))


def trees_for(similarity: float, depth: int, recall: float) -> int:
    """Trees needed to find a pair with probability ``recall`` if all its nodes are branched to full depth."""
    kept = min(similarity, 0.999) ** depth
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - kept)))


def _nodes(docs: DataFrame, trees: int, depth: int, node_docs: int) -> tuple[DataFrame, DataFrame]:
    """Small nodes of all trees, and the nodes that no path splits, as rows (node, doc_id); ``docs`` has one row per class.

    Each step adds a token to the path and takes only the documents of nodes that are still too large.  The small nodes
    include parts of those that stay too large.
    """
    def sized(level: int) -> DataFrame:
        """Documents by node, which is named by its tree and the tokens that lead to it."""
        path = F.expr(f"substring(tokens, 4 * {depth} * tree + 1, {4 * level})")
        rows = open_docs.join(docs, "doc_id") if level > 1 else open_docs
        rows = rows.select("doc_id", "tree", F.xxhash64("tree", path).alias("node"))
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"))
        return materialise(rows.join(sizes.where(F.col("size") > 1), "node"))

    fits = F.col("size") <= node_docs
    open_docs = docs.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    nodes, level = sized(1), 2
    chosen = nodes.where(fits).select("doc_id", "node")
    while level <= depth and not nodes.where(~fits).isEmpty():
        open_docs = nodes.where(~fits).select("doc_id", "tree")
        nodes = sized(level)
        level += 1
        if level > depth:  # what no path splits is compared in parts
            part = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("size") / node_docs))
            ends = nodes.withColumn("node", F.when(fits, F.col("node")).otherwise(F.xxhash64("node", part)))
        else:
            ends = nodes.where(fits)
        chosen = chosen.union(ends.select("doc_id", "node"))
    return chosen, nodes.where(~fits).select("node", "doc_id")


def _blocks(crowded: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of blocks (node, doc_id, label) that bring together all documents of a node with different labels.

    A document's label is its component in ``known``.  Those of a node's largest component are not paired with each other.
    """
    rows = crowded.join(known, "doc_id", "left").select("node", "doc_id", F.coalesce("component_id", "doc_id").alias("label"))
    rows = materialise(rows)
    sizes = rows.groupBy("node", "label").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("main")).where("size > main.n")
    outer = F.ceil((F.col("size") - F.col("main.n")) / BLOCK_DOCS)  # blocks of the other components, which come first
    inner = F.ceil(F.col("main.n") / BLOCK_DOCS)
    inside, draw = F.col("label") == F.col("main.label"), F.xxhash64("doc_id")
    rows = rows.join(sizes, "node").select(
        "node", "doc_id", "label", F.when(inside, outer + F.pmod(draw, inner)).otherwise(F.pmod(draw, outer)).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(inside, outer).otherwise(outer + inner) - 1)).alias("other"))
    return rows.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "doc_id", "label")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL, depth: int = DEPTH, node_docs: int = NODE_DOCS) -> DataFrame:
    """The near-duplicate component of every document.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Words are runs without ASCII white space, A-Z lower-cased.  Two
    documents are linked if their sets' Jaccard similarity is at least
    ``similarity`` (in whole percent).  One tree finds a pair of similarity s
    with probability s in a node that is small at once, and with s to the
    power of the path's length (``depth`` at most) where nodes had to be
    branched.  There are as many trees as it takes to find a pair at the
    threshold with probability ``recall`` at full depth.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (true for that smallest document).  Null texts
    and texts without words have no shingles and stay alone; rows without an
    id are left out; repeated rows are kept; an empty table gives an empty
    result.
    """
    percent = round(100 * similarity)
    ids = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    trees = trees_for(similarity, depth, recall)
    keys = np.random.default_rng(7).integers(1, 1 << 63, trees * depth, np.uint64) * np.uint64(2) + np.uint64(1)
    sketches = materialise(ids.mapInArrow(
        lambda batches: _sketches(batches, shingle_words, keys),
        "doc_id long, n_shingles long, set_id binary, tokens binary, signature binary"))
    classes = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    heads = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    heads = heads.select("doc_id", "tokens", "signature").dropDuplicates(["doc_id"])
    # Four deviations below the threshold: fewer than one link in ten thousand is missed for its estimate.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / BINS)

    def linked(nodes: DataFrame) -> DataFrame:
        """Confirmed links between documents of a node (node, doc_id, label) with different labels."""
        rows = nodes.join(heads, "doc_id").select("node", "doc_id", "label", "signature")
        groups = rows.repartition("node").sortWithinPartitions("node").mapInArrow(
            lambda batches: _alike(batches, least), "members array<long>").distinct()
        members = materialise(groups.select(F.xxhash64("members").alias("group"), F.explode("members").alias("doc_id")))
        texts = members.join(ids, "doc_id")
        return texts.select("group", "doc_id", "text").repartition("group").sortWithinPartitions("group").mapInArrow(
            lambda batches: _confirmed(batches, shingle_words, percent), "a long, b long")

    nodes, crowded = _nodes(heads.drop("signature"), trees, depth, node_docs)
    links = linked(nodes.withColumn("label", F.col("doc_id")))
    if not crowded.isEmpty():
        links = materialise(links)
        links = links.union(linked(_blocks(crowded, components(links))))
    joined = components(links).withColumnRenamed("doc_id", "class_id")
    return (sketches.join(classes, "set_id", "left").join(joined, "class_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "class_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with the first document of every near-duplicate component, columns as they are.

    Rows without an id are kept.
    """
    gone = near_duplicates(docs, **options).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
