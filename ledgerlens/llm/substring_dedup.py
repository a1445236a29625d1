"""Removal of passages that already stand earlier in the corpus.

The corpus is cut into blocks, the phrases of every block are indexed, and
each document's phrases are looked up in that index.  Overlapping hits are
merged into factors: a factor is a longest run of words in which each phrase
of ``phrase_words`` words also starts at an earlier place, in a document with
a smaller id or further up in the same one.  Phrases that cross the boundary
of two factors are looked up like all others, so no repeat is lost where one
source ends and the next begins.

The index is spread over shards by phrase hash.  A block sends each of its
distinct phrases once, packed to about ten bytes, and gets back which of them
have an earlier source; texts are shuffled once, to cut the factors out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import byte_texts, phrase_hashes, word_hashes

PHRASE_WORDS = 20
BLOCK_PHRASES = 2_000_000  # phrases held by a task before it sends a block
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _pack(*columns: np.ndarray) -> bytes:
    """Ascending or small numbers, compressed: equal bytes of neighbours lie together."""
    planes = [np.diff(c, prepend=c.dtype.type(0)) if k == 0 else c for k, c in enumerate(columns)]
    raw = b"".join(p.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for p in planes)
    return len(columns[0]).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes, columns: int = 2) -> list[np.ndarray]:
    count = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], decompressed_size=count * 8 * columns, codec="zstd", asbytes=True)
    planes = np.frombuffer(raw, np.uint8).reshape(columns, 8, count)
    found = [np.ascontiguousarray(p.T).view(np.int64).ravel() for p in planes]
    return [np.cumsum(found[0]), *found[1:]]


def _blocks(batches: Iterable[pa.RecordBatch], phrase_words: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Rows (shard, block, phrases, places): what each block has to ask each index shard.

    Repeats inside the block need no index; they travel as places without phrases.
    """
    task, sent = TaskContext.get().partitionId(), 0
    held: list[tuple[int, np.ndarray]] = []
    size = 0

    def block() -> pa.RecordBatch:
        held.sort(key=lambda x: x[0])
        hashes = np.concatenate([h for _, h in held])
        docs = np.repeat(np.array([d for d, _ in held], np.int64), [len(h) for _, h in held])
        starts = np.concatenate([np.arange(len(h)) for _, h in held])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = np.zeros(len(order), bool)
        again[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
        fresh = np.zeros(len(order), bool)
        fresh[order[new]] = True
        at = np.flatnonzero(fresh)
        shard = (hashes[at] % np.uint64(shards)).astype(np.int64)
        at = at[np.argsort(shard, kind="stable")]
        shard.sort()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        rows = [(int(shard[a]), hashes[at[a:b]].tobytes(), _pack(docs[at[a:b]], starts[at[a:b]]))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if again.any():
            rows.append(((task + sent) % shards, None, _pack(docs[again], starts[again])))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([task << 32 | sent] * len(rows), pa.int64()),
             pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
            ["shard", "block", "phrases", "places"])

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True):
            if doc is None or text is None:
                continue
            hashes = phrase_hashes(word_hashes(text.split()), phrase_words)
            if len(hashes):
                held.append((doc, hashes))
                size += len(hashes)
            if size >= BLOCK_PHRASES:
                yield block()
                held, size, sent = [], 0, sent + 1
    if held:
        yield block()


def _sources(rows: pd.DataFrame) -> pd.DataFrame:
    """One index shard: the places, by block, whose phrase also stands at an earlier place."""
    out = [(b, p) for b, h, p in zip(rows["block"], rows["phrases"], rows["places"], strict=True) if h is None]
    asked = [(b, h, p) for b, h, p in zip(rows["block"], rows["phrases"], rows["places"], strict=True)
             if h is not None]
    if asked:
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for _, h, _ in asked])
        places = [_unpack(p) for _, _, p in asked]
        docs, starts = (np.concatenate([p[k] for p in places]) for k in (0, 1))
        block = np.repeat(np.arange(len(asked)), [len(p[0]) for p in places])
        order = np.argsort(hashes)
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        shared = shared[np.lexsort((starts[shared], docs[shared], hashes[shared]))]
        if len(shared):
            ranked = hashes[shared]
            new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
            first = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
            later = np.sort(shared[(docs[shared] != docs[first]) | (starts[shared] != starts[first])])
            cuts = np.searchsorted(block[later], np.arange(len(asked) + 1))
            out += [(asked[k][0], _pack(docs[later[a:b]], starts[later[a:b]]))
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pd.DataFrame(out, columns=["block", "places"])


def _factors(rows: pd.DataFrame, phrase_words: int) -> pd.DataFrame:
    """One block: its documents' factors, as word ranges [from, to) that don't touch."""
    places = [_unpack(p) for p in rows["places"]]
    docs, starts = (np.concatenate([p[k] for p in places]) for k in (0, 1))
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + phrase_words)])
    begin = np.flatnonzero(new)
    end = np.concatenate([begin[1:], [len(docs)]]) - 1
    spans = pd.DataFrame({"doc_id": docs[begin], "begins": starts[begin], "ends": starts[end] + phrase_words})
    return spans.groupby("doc_id", as_index=False).agg(list)


def repeated_spans(docs: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Word ranges of each document that repeat earlier text.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``begins`` and ``ends`` (arrays of equal
    length; words from 0, ends exclusive), one row per document with repeats.
    Null and empty texts and rows without an id have none; rows repeated with
    their id count as one document; an empty table gives an empty result.
    """
    shards = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _blocks(batches, phrase_words, shards),
        "shard long, block long, phrases binary, places binary")
    known = asked.groupBy("shard").applyInPandas(_sources, "block long, places binary")
    found = known.groupBy("block").applyInPandas(
        lambda rows: _factors(rows, phrase_words), "doc_id long, begins array<int>, ends array<int>")
    return found.groupBy("doc_id").agg(F.max("begins").alias("begins"), F.max("ends").alias("ends"))


def _kept(words: list, begins: list[int] | None, ends: list[int] | None) -> list:
    out, at = [], 0
    for begin, end in zip(begins or [], ends or [], strict=True):
        out += words[at:begin]
        at = end
    return out + words[at:]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, begins, ends in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)),
                                           batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            words = (text or b"").split()
            kept = _kept(words, begins, ends)
            rows.append((doc, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["doc_id", "n_words", "n_removed", "kept_sha256"])


def removal_report(docs: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Per document its words, the words removed as repeats, and a digest of those kept.

    The digest is SHA-256 of the kept words joined by one space.  Null texts
    have no words.
    """
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.join(repeated_spans(docs, phrase_words), "doc_id", "left").mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans; what stands between the other words stays as it is."""
    for batch in batches:
        texts = []
        for text, begins, ends in zip(byte_texts(batch.column("text")), batch.column("__begins").to_pylist(),
                                      batch.column("__ends").to_pylist(), strict=True):
            if text is not None and begins:
                words = [m.span() for m in WORD.finditer(text)]
                out, at = [], 0
                for begin, end in zip(begins, ends, strict=True):
                    out.append(text[at:words[begin][0]])
                    at = words[end][0] if end < len(words) else len(text)
                text = b"".join([*out, text[at:]])
            texts.append(text)
        names = [n for n in batch.schema.names if n not in ("__begins", "__ends")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()) if n == "text" else batch.column(n) for n in names], names)


def remove_repeats(docs: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; rows and other columns stay.

    A document that only repeats earlier text keeps its row with an empty text.
    """
    spans = repeated_spans(docs, phrase_words).toDF("__doc", "__begins", "__ends")
    rows = docs.join(spans, docs["doc_id"] == F.col("__doc"), "left").drop("__doc")
    return rows.mapInArrow(_cut, docs.schema)
