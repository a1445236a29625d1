"""Text quality scores from a kernel ridge classifier.

Each text is described by a few statistics.  Random Fourier features turn
them into a space where a linear model approximates one with a Gaussian
kernel.  Every task sums the normal equations of the labelled rows it reads,
the sums are added in a tree, and the driver solves one small system.  The
ridge scores are calibrated to probabilities by isotonic regression over a
fixed grid of score bins, counted on all labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import byte_texts
from ledgerlens.session import materialise

STATISTICS = ("log_words", "word_length", "word_length_spread", "distinct_words", "top_word", "marks", "digits",
              "capitals", "letters_beyond_ascii", "lines", "repeated_lines", "word_ends_in_mark", "lone_marks",
              "short_words", "sentence_words", "long_words")
FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1.0
BINS = 200

_KIND = np.zeros(256, np.uint8)
for _c in range(256):
    _KIND[_c] = (1 if 48 <= _c < 58 else 2 if 65 <= _c < 91 else 3 if 97 <= _c < 123 else 4 if _c >= 128
                 else 0 if _c in (9, 10, 11, 12, 13, 32) else 5)


def statistics(text: bytes) -> list[float]:
    """The statistics named in ``STATISTICS``, zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=6) / len(raw)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.bincount(np.fromiter((w[-1] for w in words), np.uint8, len(words)), minlength=256)
    heads = np.fromiter((w[0] for w in words), np.uint8, len(words))
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    stops = int(ends[[33, 46, 63]].sum())
    return [float(np.log1p(len(words))), float(sizes.mean()), float(sizes.std()), len(counts) / len(words),
            max(counts.values()) / len(words), float(kinds[5]), float(kinds[1]), float(kinds[2]), float(kinds[4]),
            len(lines) / len(words), 1 - len(set(lines)) / max(len(lines), 1),
            float(ends[_KIND == 5].sum()) / len(words), float(np.mean((sizes == 1) & (_KIND[heads] == 5))),
            float(np.mean(sizes <= 3)), min(len(words) / (stops + 1), 200.0), float(np.mean(sizes > 12))]


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t or b"") for t in byte_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                         ["doc_id", "statistics"])


def measure(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row; null texts count as empty."""
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measured, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """A fitted scorer: standardising, Fourier features, ridge weights and calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    grid: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -6, 6)
        return np.hstack([np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / FEATURES), scaled / 10,
                          np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.grid, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence to ``values``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _rows(batch: pa.RecordBatch, name: str = "statistics") -> np.ndarray:
    return np.array(batch.column(name).to_pylist(), float).reshape(batch.num_rows, -1)


def _summed(table: DataFrame, terms) -> np.ndarray:
    """Sum over all batches of an array computed from each; tasks send one sum each, added in a tree."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = terms(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = table.mapInArrow(task, "part binary").rdd.map(lambda r: np.frombuffer(r["part"]))
    return parts.treeAggregate(np.zeros(1), lambda a, b: a + b, lambda a, b: a + b)


def fit(measured: DataFrame, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``measured`` (``statistics`` and ``label``, 0 or 1).

    Without rows, or with one label only, every score is that label's share
    (0.5 without rows).
    """
    table, width = measured.where("label IS NOT NULL"), len(STATISTICS)
    sums = _summed(table, lambda b: (lambda x: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))(_rows(b)))
    count = max(float(sums[0]), 1.0)
    sums = np.broadcast_to(sums, (1 + 2 * width,))
    mean = sums[1:1 + width] / count
    spread = np.sqrt(np.maximum(sums[1 + width:] / count - mean ** 2, 1e-12)) + 1e-6
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, spread, rng.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + width + 1), np.zeros(1), np.full(1, 0.5))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        known, labels = model.features(_rows(batch)), np.array(batch.column("label"), float)
        return np.concatenate([(known.T @ known).ravel(), known.T @ labels])

    size = len(model.weights)
    sums = np.broadcast_to(_summed(table, equations), (size * size + size,))
    weights = np.linalg.solve(sums[:-size].reshape(size, size) + RIDGE * np.eye(size), sums[-size:])
    fitted = QualityModel(mean, spread, model.waves, model.phases, weights, model.grid, model.chances)
    grid = np.linspace(-0.5, 1.5, BINS)

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        at = np.clip(np.rint((fitted.raw(_rows(batch)) + 0.5) / 2 * (BINS - 1)), 0, BINS - 1).astype(int)
        labels = np.array(batch.column("label"), float)
        return np.concatenate([np.bincount(at, minlength=BINS).astype(float), np.bincount(at, labels, BINS)])

    seen, good = np.broadcast_to(_summed(table, counted), (2 * BINS,)).reshape(2, BINS)
    if seen.sum():
        used = seen > 0
        fitted.grid, fitted.chances = grid[used], isotonic(good[used] / seen[used], seen[used])
    return fitted


def assess(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every row of ``measured``."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(_rows(batch)) if batch.num_rows else [], pa.float64())],
                ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(scored, "doc_id long, score double")


def quality_scores(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every text, learned from ``labels`` (``doc_id``, ``label``).

    Null texts score as empty ones; labels of unknown texts and null labels
    teach nothing; repeated rows keep their number; extra columns are ignored.
    """
    measured = materialise(measure(texts))
    known = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double").alias("label"))
    return assess(measured, fit(materialise(measured.join(known, "doc_id"))))
