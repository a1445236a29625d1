"""Streaming jobs over the transfer log: de-duplicated ingest and hourly totals.

Both jobs follow the transfer files as a stream and process micro-batches
with ``foreachBatch``.  Exactly-once output comes from idempotent batch
writes rather than from unbounded streaming state:

* a batch's files are loaded into the day-partitioned row table that all
  jobs over transfers share, so logs delivered twice -- in one batch or in
  different batches, however late -- are kept once, and a batch replayed
  after a restart, or loaded by another job before, adds nothing;
* hourly totals are recomputed from the row table for the days a batch
  touches and those day partitions are overwritten.

The streaming checkpoint records which files were read; together these
make a stop at any point followed by a restart give the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.units import exact_sum
from ledgerlens.plans.storage import job_table_path
from ledgerlens.plans.tables import TRANSFER_COLUMNS, load_transfers, rewrite_days, transfer_table
from ledgerlens.session import ensure_utc
from ledgerlens.sources import SCHEMAS, read_stream, table_path


def transfer_files(spark: SparkSession, source: str) -> DataFrame:
    """The transfer files under ``source`` as a stream; a batch names the file of each of its rows."""
    stream = read_stream(spark, source, SCHEMAS["token_transfers"])
    return stream.select(F.col("_metadata.file_path").alias("file"))


def files_of(batch: DataFrame) -> list[str]:
    """Names of the files of a micro-batch."""
    return sorted(r["file"] for r in batch.distinct().collect())


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_transfer_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Append each distinct transfer row once to the day-partitioned ``target``."""
    ensure_utc(spark)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        load_transfers(batch.sparkSession, files_of(batch), target)

    run_available(transfer_files(spark, source), handle, checkpoint, "transfers_stream_ingest")
    return spark.read.parquet(target).select(*TRANSFER_COLUMNS, "day")


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Per token and hour: distinct rows, exact raw volume, distinct senders."""
    per_sender = rows.groupBy(F.col("contract_address").alias("token"),
                              F.date_trunc("hour", "evt_block_time").alias("hour"), "day", "from_address").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("value").alias("_v"),
        F.sum(F.col("value").isNotNull().cast("int")).alias("_nv"))
    overflow = F.sum(F.when(F.col("_v").isNull() & (F.col("_nv") > 0), 1).otherwise(0)) > 0
    return per_sender.groupBy("token", "hour", "day").agg(
        F.sum("_n").cast("bigint").alias("transfers"),
        F.when(overflow, F.lit(None)).otherwise(exact_sum("_v")).alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("senders"))


def hourly_transfer_stream(spark: SparkSession, source: str, rows_table: str, target: str,
                           checkpoint: str) -> DataFrame:
    """Maintain hourly transfer totals per token from the transfer stream."""
    ensure_utc(spark)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        session, files = batch.sparkSession, files_of(batch)
        load_transfers(session, files, rows_table)
        rewrite_days(session, files, rows_table, hourly_totals, target)

    run_available(transfer_files(spark, source), handle, checkpoint, "transfers_hourly_stream")
    return spark.read.parquet(target).select("token", "hour", "transfers", "volume", "senders")


def transfers_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the transfer logs of ``root`` into its de-duplicated day-partitioned table."""
    return ingest_transfer_stream(spark, table_path(root, "token_transfers"), transfer_table(spark, root),
                                  job_table_path(spark, root, "transfers_stream_checkpoint"))


def transfers_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the transfer logs of ``root`` into hourly per-token totals."""
    base = job_table_path(spark, root, "transfers_hourly")
    return hourly_transfer_stream(spark, table_path(root, "token_transfers"), transfer_table(spark, root),
                                  f"{base}/totals", f"{base}/_checkpoint")
