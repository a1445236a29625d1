"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed to cells, one for each combination of source, language
and topic.  The cells' token weights are raked: one margin after the other is
scaled to its targets until all fit.  A document is then drawn with the rate
of its cell, so the expected tokens of the sample meet the targets.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialise

MARGINS = ("source", "lang", "topic")
SWEEPS = 20
TOLERANCE = 1e-3
SMOOTHING = 0.7
SALTS = 128  # parts over which the documents of a cell are spread when they get its rate

#: Words that mark a topic, in the order in which topics are tried.
TOPICS = {
    "legal": r"(?i)\b(licen[sc]ed?|copyright|rights reserved|warranty)\b",
    "contact": r"(?i)(?<![\w.+-])[\w.+-]+@[\w-]+\.[a-z]{2,}|\+?\d[\d ()-]{8,}\d",
    "table": r"( \| [^\n|]*){3}",
}


def topic_of(text: Column) -> Column:
    """First topic of ``TOPICS`` whose pattern occurs in the text, else ``prose``."""
    found = F.when(F.lit(False), F.lit(""))
    for topic, pattern in TOPICS.items():
        found = found.when(text.rlike(pattern), topic)
    return found.otherwise("prose")


def smoothed_targets(cells: DataFrame, margin: str, power: float = SMOOTHING) -> DataFrame:
    """Target shares of a margin: its token shares to a power, which lifts small sources and languages."""
    tokens = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = tokens.agg(F.sum(F.pow("tokens", F.lit(power)))).first()[0]
    return tokens.select(margin, (F.pow("tokens", F.lit(power)) / F.lit(total)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = SWEEPS, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with ``weight``: token shares that fit the targets of every margin.

    ``cells`` has the margins' columns and ``tokens``; a target table has its
    margin's column and ``share``.  Values without a target get weight 0.
    Stops when no margin is off by more than ``tolerance``.  Targets that
    contradict each other never fit; after ``sweeps`` sweeps the weights are taken
    as they are, with a warning that tells how far they are off.
    """
    now = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, shares in targets.items():
        now = now.join(shares.select(margin, F.col("share").alias(f"__{margin}")), margin, "left")
    # Sums over windows, as joins of a table with itself would multiply its estimated size with every sweep.
    for _ in range(sweeps):
        for margin in targets:
            have = F.sum("weight").over(Window.partitionBy(margin))
            factor = F.when(have > 0, F.coalesce(f"__{margin}", F.lit(0.0)) / have).otherwise(0.0)
            now = now.withColumn("weight", F.col("weight") * factor)
        now = materialise(now)
        gaps = [now.groupBy(margin).agg(F.abs(F.sum("weight") - F.max(f"__{margin}")).alias("gap")).select("gap") for margin in targets]
        off = reduce(DataFrame.union, gaps).agg(F.max("gap")).first()[0]
        if off is None or off <= tolerance:
            return now
    warnings.warn(f"the mix can't meet its targets: a share is off by {off:.4f}", stacklevel=2)
    return now


def _cells(docs: DataFrame, topic: Column | None) -> dict[str, Column]:
    """Margins and tokens of a document, as expressions over its row."""
    return {**{m: F.coalesce(docs[m], F.lit("")) for m in MARGINS[:2]},
            "topic": F.coalesce(topic if topic is not None else topic_of(docs["text"]), F.lit("")),
            "n_tokens": F.coalesce(F.size(F.array_remove(F.split(docs["text"], r"[ \t-\r]+"), "")), F.lit(0)).cast("long")}


def cell_rates(rows: DataFrame, targets: dict[str, DataFrame] | None, budget: float) -> DataFrame:
    """Expected copies of the documents of each cell; ``rows`` has the margins and ``n_tokens`` of every document."""
    cells = materialise(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"))
    given = targets or {}
    shares = {m: given[m] if m in given else materialise(smoothed_targets(cells, m)) for m in MARGINS}
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    return rake(cells, shares).select(*MARGINS, (F.col("weight") * (budget * total) / F.col("tokens")).alias("rate"))


def _copies(rate: Column, seed: int, doc_id: Column) -> Column:
    chance = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance)


def mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, topic: Column | None = None,
            budget: float = 1.0, seed: int = 0) -> DataFrame:
    """The rate and the number of times at which every document enters the mix.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored.  ``targets`` gives target shares for any of the margins
    source, lang and topic; a margin without targets gets smoothed shares.
    ``budget`` is the size of the mix as a share of the corpus' tokens (words).

    Returns ``doc_id``, the margins, ``n_tokens``, ``rate`` (expected copies)
    and ``copies``: the rate rounded up or down by chance, from a hash of the
    id, so that its mean is the rate.  No rate is capped; a document of a rare
    source may be taken several times.  Null margins are a value of their own,
    written as an empty string.  Documents without words have rate 0.
    """
    rows = materialise(docs.select(F.col("doc_id").cast("long"), *(c.alias(name) for name, c in _cells(docs, topic).items())))
    out = rows.join(cell_rates(rows, targets, budget), list(MARGINS), "left").withColumn(
        "rate", F.when(F.col("n_tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0))
    return out.select("doc_id", *MARGINS, "n_tokens", "rate", _copies(F.col("rate"), seed, F.col("doc_id")).alias("copies"))


def draw(docs: DataFrame, targets: dict[str, DataFrame] | None = None, topic: Column | None = None, budget: float = 1.0,
         seed: int = 0) -> DataFrame:
    """The documents that enter the mix, each once, with the columns ``topic``, ``rate`` and ``copies`` added.

    Rates and copies are those of :func:`mixture`.  Every row is drawn for itself, so repeated
    rows and rows without an id stay as many as they are.  A new column whose name is taken gets
    underscores behind it.
    """
    own = [f"__{name}" for name in (*MARGINS, "n_tokens")]
    cells = _cells(docs, topic)
    rows = docs.select(*(c.alias(name) for name, c in cells.items()))
    salt = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS)).cast("int")
    rates = (cell_rates(rows, targets, budget).toDF(*own[:3], "__rate")
             .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    copies = _copies(F.col("__rate"), seed, F.col("doc_id").cast("long"))
    found = (docs.select("*", *(c.alias(name) for name, c in zip(own, cells.values(), strict=True)), salt.alias("__salt"))
             .where("__n_tokens > 0").join(rates, [*own[:3], "__salt"]).withColumn("__copies", copies).where("__copies > 0"))
    names = []
    for name in ("topic", "rate", "copies"):
        while name in docs.columns:
            name += "_"
        names.append(name)
    return found.select(*docs.columns, *(F.col(c).alias(n) for c, n in zip(("__topic", "__rate", "__copies"), names, strict=True)))
