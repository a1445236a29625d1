"""Benchmark passages in training documents, found with a positional inverted index.

The test items are cut into phrases.  For every phrase the two terms that are
rarest in the documents are the anchors, and the index stores the places of
all anchor terms, those of a rarest one with the words around it.  Shifting
the postings of an anchor by its place in the phrase gives the starts at which
the phrase may stand; the shifted lists of both anchors are intersected, and
the words around confirm the rest.  The same postings show proximity matches,
where a phrase's words stand close together in another order.

Only built-in expressions are used.  The documents are read twice: to count the
phrases' terms, and to store the places of the anchors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialise

PHRASE_WORDS = 10
#: Anchor terms that are broadcast at once, about 50 MB; more are looked up in several passes.
BROADCAST_TERMS = 500_000
MARK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _folded(word: Column) -> Column:
    return F.translate(word, UPPER, UPPER.lower())


def _split(text: Column) -> Column:
    """A text's words between two empty strings: word ``n`` from 1 has index ``n``."""
    return F.split(F.concat(F.lit("."), F.coalesce(text, F.lit("")), F.lit(".")), MARK)


def item_phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Phrases of the items (``item_id``, ``text``): ``phrase`` (its words) and ``item_id``, both distinct together.

    A phrase is every run of ``phrase_words`` consecutive words; an item with
    fewer words, but not none, is one phrase.
    """
    words = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"),
        F.array_remove(F.transform(_split(F.col("text")), _folded), "").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (phrase_words - 1), F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(phrase_words)).alias("phrase")).distinct())


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of ``terms`` in ``docs``: their columns, ``doc_id``, ``position`` (from 1) and the document's ``words``."""
    wanted = materialise(terms)
    passes = max(1, -(-wanted.count() // BROADCAST_TERMS))
    rows = docs.select(F.col("doc_id").cast("long"), _split(F.col("text")).alias("words"))
    rows = rows.select("doc_id", "words", F.posexplode("words").alias("position", "word")).withColumn(
        "term", _folded(F.col("word")))
    parts = [rows.join(F.broadcast(wanted.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k)), "term")
             for k in range(passes)]
    return reduce(DataFrame.union, parts).where("position > 0").drop("word")


def anchors(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """The two terms of each phrase that are rarest in ``docs``.

    Returns ``phrase``, ``term``, ``offset`` (from 0) and ``place`` (1 or 2; a
    phrase of one word has its only term in both).
    """
    terms = materialise(phrases.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("offset", "term")))
    counts = _places(docs, terms.select("term").distinct()).groupBy("term").agg(F.count("*").alias("times"))
    order = Window.partitionBy("phrase").orderBy(F.coalesce("times", F.lit(0)), "offset")
    ranked = terms.join(counts, "term", "left").withColumn("rank", F.row_number().over(order)).where("rank <= 2")
    places = F.when(F.size("phrase") == 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array("rank"))
    return ranked.select("phrase", "term", "offset", F.explode(places).alias("place"))


def postings(docs: DataFrame, chosen: DataFrame, reach: int) -> DataFrame:
    """The index: places of the chosen anchors as ``doc_id``, ``term``, ``position`` (from 1) and ``around``.

    ``around`` holds, for the rarest term of any phrase, the words from
    ``reach`` before to ``reach`` after the place, joined by spaces.  Each
    document also has one row with an empty term, whose position is its number
    of words plus one.
    """
    terms = chosen.groupBy("term").agg(F.min("place").alias("place"))
    begin = F.greatest(F.col("position") - reach, F.lit(1))
    around = _folded(F.array_join(F.slice("words", begin + 1, F.col("position") + reach - begin + 1), " "))
    found = _places(docs, terms.union(terms.sparkSession.sql("SELECT '' AS term, 0 AS place")))
    return found.select("doc_id", "term", "position", F.when(F.col("place") == 1, around).alias("around"))


def find_phrases(index: DataFrame, chosen: DataFrame, reach: int) -> DataFrame:
    """Places of phrases in the indexed documents: ``doc_id``, ``phrase``, ``start`` (from 1) and ``exact``.

    ``index`` comes from :func:`postings`, ``chosen`` from :func:`anchors`.
    Exact places have the phrase's words in order; at the others all its words
    stand within ``reach`` words of its rarest term.
    """
    shifted = index.where("term != ''").join(chosen, "term").select(
        "doc_id", "phrase", "place", F.split("around", " ").alias("around"), "position", (F.col("position") - F.col("offset")).alias("start"))
    first, second = shifted.where("place = 1"), shifted.where("place = 2").select("doc_id", "phrase", "start")
    begin = F.greatest(F.col("position") - reach, F.lit(1))
    same = (F.col("start") >= begin) & (
        F.slice("around", F.greatest(F.col("start") - begin, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    exact = first.join(second, ["doc_id", "phrase", "start"], "left_semi").where(same)
    near = first.where(~same & (F.size(F.array_except("phrase", "around")) == 0))
    return (exact.select("doc_id", "phrase", "start", F.lit(True).alias("exact"))
            .union(near.select("doc_id", "phrase", "start", F.lit(False).alias("exact"))))


def contamination(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """What each document shares with the test items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of digits, letters and
    characters beyond ASCII, A-Z lower-cased.  Returns for every document
    ``doc_id``, ``n_words``, ``n_hit`` (words in exact places of phrases),
    ``n_items`` (items with such phrases), ``items_sha256`` (SHA-256 of their
    ids, sorted as strings and joined by commas), ``contaminated`` (any hit)
    and ``n_near`` (phrases with proximity matches only).

    Null texts have no words; items without id or words match nothing; a
    document without an id has no hits; repeated rows are kept; without
    documents the result is empty, without items nothing is hit.
    """
    reach = phrase_words - 1
    phrases = materialise(item_phrases(items, phrase_words))
    chosen = materialise(anchors(phrases, docs))
    index = materialise(postings(docs, chosen, reach))
    places = materialise(find_phrases(index, chosen, reach))
    exact = places.where("exact").select(
        "doc_id", "start", (F.col("start") + F.size("phrase")).alias("end")).groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = exact.select("doc_id", fresh.alias("words")).groupBy("doc_id").agg(F.sum("words").alias("n_hit"))
    named = (places.where("exact").select("doc_id", "phrase").distinct().join(phrases, "phrase")
             .select("doc_id", "item_id").distinct().groupBy("doc_id")
             .agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    near = places.groupBy("doc_id", "phrase").agg(F.max("exact").alias("exact")).where("NOT exact").groupBy("doc_id").agg(
        F.count("*").alias("n_near"))
    sizes = index.where("term = ''").select("doc_id", (F.col("position") - 1).cast("long").alias("n_words"))
    joined = sizes.join(hits, "doc_id", "left").join(named, "doc_id", "left").join(near, "doc_id", "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def drop_contaminated(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a phrase of a test item; columns stay as they are."""
    hit = contamination(docs, items, phrase_words).where("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)
