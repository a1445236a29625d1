"""Language identification with language-bitmask n-gram filters.

The filters of all languages lie bit-sliced in tables of 64 languages each:
slot ``s`` holds a word whose bit ``l`` says that the table's language ``l``
has set slot ``s`` of its Bloom filter.  ANDing the slots of an n-gram gives every language that contains it
at once.  A language's score is the share of a text's n-grams in its filter,
corrected for the filter's rate of false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import byte_texts, mix
from ledgerlens.session import materialise

NGRAM_BYTES = 4
COMMON = 2e-4  # share of a language's n-grams that one must have to enter its filter: 5,000 of them at most
SLOTS = 1 << 18
PROBES = 2
SAMPLE = 4000  # most texts of a language that the filters are learned from
HELD = 1 << 22  # most n-grams that a task counts before it hands them on
SLICE = 1 << 20  # bytes of a text that are looked up at once
UNKNOWN = "und"


@dataclass
class LanguageFilters:
    """Bit-sliced filters; row ``k`` of ``slots`` has the 64 languages from number ``64 * k`` on."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def ngrams(text: bytes, size: int = NGRAM_BYTES) -> np.ndarray:
    """All runs of ``size`` bytes of a text, A-Z lower-cased, digits and marks read as spaces."""
    raw = np.frombuffer(b" " + text.lower().translate(_LETTERS) + b" ", np.uint8).astype(np.uint64)
    raw = raw[np.concatenate([[True], (raw[1:] != 32) | (raw[:-1] != 32)])]
    out = np.zeros(max(0, len(raw) - size + 1), np.uint64)
    for k in range(size):
        out = out << np.uint64(8) | raw[k:k + len(out)]
    return out


_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _places(grams: np.ndarray) -> list[np.ndarray]:
    mixed = mix(grams + np.uint64(1))
    return [(mixed >> np.uint64(20 * k)) & np.uint64(SLOTS - 1) for k in range(PROBES)]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, summed over what the task reads."""
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x for x, (g, _) in sums.items() for _ in range(len(g))], pa.string()),
             pa.array(np.concatenate([g for g, _ in sums.values()]).view(np.int64)),
             pa.array(np.concatenate([c for _, c in sums.values()]))], ["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True):
            grams, counts = np.unique(ngrams(text), return_counts=True)
            if lang in sums:
                grams = np.concatenate([sums[lang][0], grams])
                counts = np.concatenate([sums[lang][1], counts])
                if len(grams) > 1 << 18:
                    grams, at = np.unique(grams, return_inverse=True)
                    counts = np.bincount(at, counts).astype(np.int64)
            sums[lang] = grams, counts
        if sum(len(g) for g, _ in sums.values()) > HELD:
            yield flush()
            sums.clear()
    if sums:
        yield flush()


def learn_filters(texts: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Filters of every language in ``texts`` (``doc_id``, ``text``, ``lang``).

    They hold the n-grams that make up at least ``COMMON`` of a language,
    counted over about ``sample`` texts of it at most, taken by a hash of the id.  Rows
    without text or language teach nothing.
    """
    known = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg(F.count("*").alias("texts"))
    languages = sorted(r["lang"] for r in share.collect())
    slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    if not languages:
        return LanguageFilters([], slots, np.zeros(0))
    draw = F.pmod(F.xxhash64(F.lit("languages"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    counts = materialise(
        known.join(F.broadcast(share), "lang").where(draw < sample / F.col("texts")).select("lang", "text")
        .mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= COMMON * F.col("total"))
    numbers = {lang: k for k, lang in enumerate(languages)}
    for lang, grams in common.groupBy("lang").agg(F.collect_list("gram")).collect():
        row, bit = divmod(numbers[lang], 64)
        for places in _places(np.array(grams, np.int64).view(np.uint64)):
            slots[row, places] |= np.uint64(1 << bit)
    filled = np.array([((slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages))])
    return LanguageFilters(languages, slots, filled ** PROBES)


def score_text(filters: LanguageFilters, text: bytes) -> np.ndarray:
    """For each language the corrected share of the text's n-grams that its filter holds."""
    hits, total = np.zeros(len(filters.languages)), 0
    for at in range(0, max(1, len(text)), SLICE):
        grams = ngrams(text[at:at + SLICE])
        places = _places(grams)
        for row, slots in enumerate(filters.slots):
            found = np.bitwise_and.reduce([slots[p] for p in places])
            for k in range(64 * row, min(64 * row + 64, len(hits))):
                hits[k] += np.count_nonzero(found & np.uint64(1 << k % 64))
        total += len(grams)
    return np.clip((hits / max(total, 1) - filters.false_rate) / (1 - filters.false_rate), 0, 1)


def predict(filters: LanguageFilters, text: bytes | None) -> tuple[str, float]:
    """Language of a text and the winner's share in the evidence for all languages.

    ``und`` with score 0 if the text is null or has no letter, or if no
    language was learned; ties go to the first language by name.
    """
    if not text or not filters.languages or not any(map(str.isalpha, text.decode())):
        return UNKNOWN, 0.0
    found = score_text(filters, text)
    best = int(found.argmax())
    return filters.languages[best], float(found[best] / found.sum()) if found[best] > 0 else 0.0


def _predicted(texts: DataFrame, filters: LanguageFilters, known_only: bool) -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score`` behind its columns."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)  # SLOTS words for each 64 languages, whatever the corpus

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(shared.value, t) for t in byte_texts(batch.column("text"))]
            rows = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "__lang", "__score"])
            yield rows.filter(pa.array([x != UNKNOWN for x, _ in found], pa.bool_())) if known_only else rows

    schema = T.StructType([*texts.schema.fields, T.StructField("__lang", T.StringType()), T.StructField("__score", T.DoubleType())])
    return texts.mapInArrow(add, schema)


def identify(texts: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``texts``; see :func:`predict`."""
    rows = _predicted(texts.select(F.col("doc_id").cast("long"), "text"), filters, known_only=False)
    return rows.select("doc_id", F.col("__lang").alias("lang_pred"), F.col("__score").alias("score"))


def keep_identified(texts: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows of ``texts`` whose language can be told, with it in ``lang``; other columns stay as they are.

    A text in which no filter finds anything keeps the language that it came with, and is left out if it has none.
    """
    given = F.col("lang") if "lang" in texts.columns else F.lit(None)
    told = F.when(F.col("__score") > 0, F.col("__lang")).otherwise(given)
    rows = _predicted(texts, filters, known_only=True).withColumn("__lang", told).where("__lang IS NOT NULL")
    return rows.select(*[F.col("__lang").alias(c) if c == "lang" else F.col(c) for c in texts.columns])


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id's decimal text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))
