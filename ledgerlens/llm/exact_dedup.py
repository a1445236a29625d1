"""Exact duplicates of documents, found by a stream with keyed state.

The stream reads documents as their files arrive.  Its state has one entry per
digest and never expires: the number of copies, the identifier of the copy that
stays and the place of its content (file and row).  The state lies in RocksDB on
disk and is saved to the stream's folder, so a later run reads new files only.
Copies are merged before they are shuffled, so a text that makes up a third of all
documents is no burden to the task that owns its digest.

A digest alone proves nothing.  Texts that share one are compared in full with the
text at the stored place, and those that differ from it form groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialise
from ledgerlens.sources.tables import stream_location

BATCH_BYTES = 1 << 40  # input of one step of the stream
PART_TEXTS = 1_000_000  # documents in the first run for each part of the state; a state keeps its number of parts
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every part reserves megabytes of disk
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FREQUENT = 1000  # a digest is frequent if it has more than a thousandth of all documents, so there are fewer than this

Normalise = Callable[[Column], Column]


def text_digest(text: Column) -> Column:
    """SHA-256 of a text."""
    return F.unhex(F.sha2(text, 256))


def _digested(docs: DataFrame, normalise: Normalise) -> DataFrame:
    """Documents' normalised text, its digest and the ``copy``: identifier, file and row."""
    copy = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select(copy.alias("copy"), normalise(F.coalesce("text", F.lit(""))).alias("text"))
    return rows.withColumn("digest", text_digest(F.col("text")))


def follow_copies(spark: SparkSession, path: str, state: str, normalise: Normalise = lambda text: text) -> DataFrame:
    """Take the documents at ``path`` that are new since the last run with this ``state`` folder into the state.

    Returns every digest's entry: ``digest``, ``copies`` and ``kept``, the copy with the
    largest ``doc_id`` (of rows with one id, the last by file and row).
    Files must not change once they have been read.
    """
    folder, name = stream_location(spark, path)
    docs = spark.read.parquet(path)
    own = spark.newSession()  # with settings for this stream only
    for key, value in {**STORE, "spark.sql.shuffle.partitions": str(max(8, docs.count() // PART_TEXTS))}.items():
        own.conf.set(key, value)
    reader = own.readStream.schema(docs.schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    entries = (_digested(reader.parquet(folder), normalise)
               .groupBy("digest").agg(F.count("*").alias("copies"), F.max("copy").alias("kept")))

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/entries/batch={batch}")

    (entries.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{state}/stream")
     .trigger(availableNow=True).start().awaitTermination())
    schema = "digest binary, copies long, kept struct<doc_id: long, file: string, row: long>, batch int"
    latest = F.max_by(F.struct("copies", "kept"), "batch").alias("latest")
    return spark.read.schema(schema).parquet(f"{state}/entries").groupBy("digest").agg(latest).select("digest", "latest.*")


def exact_duplicates(spark: SparkSession, path: str, state: str, normalise: Normalise = lambda text: text) -> DataFrame:
    """For every document at ``path``, the copy of its text that stays.

    The documents have ``doc_id`` (whole number) and ``text``; further columns are
    ignored.  Texts are equal if they are the same after ``normalise``; a null text
    counts as empty.  The copy with the largest ``doc_id`` stays; null is the smallest
    id, and of repeated rows exactly one stays.  No documents give an empty result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    entries = materialise(follow_copies(spark, path, state, normalise))
    docs = _digested(spark.read.parquet(path), normalise)
    texts = docs.groupBy("digest", "text").agg(F.count("*").alias("copies"), F.max("copy").alias("kept"))
    # Digests with a text that is not the one at the stored place.
    shared = materialise(texts.select("digest", "kept").join(entries.select("digest", F.col("kept").alias("stored")), "digest")
                         .where("kept != stored").select("digest").distinct())
    rows = materialise(docs.select("copy", "digest"))
    found = _joined(rows, entries)
    if not shared.isEmpty():
        apart = docs.join(shared, "digest").join(texts.join(shared, "digest"), ["digest", "text"])
        found = found.join(shared, "digest", "left_anti").unionByName(apart.select(found.columns))
    return found.select("copy.doc_id", F.col("kept.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("copy") == F.col("kept")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _joined(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows with their digest's entry; the few frequent digests are sent to all rows instead of the rows to them."""
    total = entries.agg(F.sum("copies")).first()[0] or 0
    frequent = F.broadcast(entries.where(F.col("copies") * FREQUENT > total))
    rest = rows.join(frequent.select("digest"), "digest", "left_anti").join(entries, "digest")
    return rows.join(frequent, "digest").unionByName(rest)
