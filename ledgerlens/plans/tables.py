"""Table-publishing batch jobs: product dimension, transfer ingest, daily totals, balance merge.

All jobs are idempotent: a rerun on the same input leaves the same table,
and a run that stopped half-way is completed by the next run.

* Transfer rows are stored once, in a table that all jobs over transfers load
  and read.
* New rows are appended only after an anti join against the target's rows
  of the days they touch, so a replayed or repeated append adds nothing.
* Partition rewrites (``mode("overwrite")`` with dynamic partition
  overwrite) replace exactly the day partitions a batch touches.
* A merge that must read and rewrite the same partitions first writes them
  whole to a staging table, from which a stopped run is completed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.units import exact_sum
from ledgerlens.plans.storage import job_table_path
from ledgerlens.session import ensure_utc, materialise
from ledgerlens.sources import SCHEMAS, read_checked, read_table, table_path

TRANSFER_COLUMNS = [f.name for f in SCHEMAS["token_transfers"].fields]
BAD_VALUE = "value failed to decode (NULL)"


#: What Spark reports for a table that was never written or has no rows yet.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE:
            raise
        return None


def in_partitions_of(table: DataFrame, rows: DataFrame, partition_col: str = "day") -> DataFrame:
    """The partitions of ``table`` that ``rows`` touch.

    Their values, days or months and so bounded by the calendar, become
    literals: only then does Spark leave out the other partitions' files.
    """
    values = [r[0] for r in rows.select(partition_col).distinct().collect()]
    return table.where(F.col(partition_col).isin([v for v in values if v is not None])
                       | (F.col(partition_col).isNull() if None in values else F.lit(False)))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, partition_col: str = "day") -> DataFrame:
    """Read a date-partitioned store with its schema; an absent or empty store reads as no rows."""
    full = T.StructType(schema.fields + [T.StructField(partition_col, T.DateType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE:
            raise
        return spark.createDataFrame([], full)


def write_by_day(df: DataFrame, path: str, mode: str = "append", partition_col: str = "day") -> None:
    """Write ``df`` partitioned by ``partition_col``.

    ``mode="overwrite"`` replaces only the partitions present in ``df``.
    The rebalance hint clusters rows by partition value before the write,
    so each day is written by few tasks (few files) while adaptive
    execution still splits a very large day across several tasks.
    """
    writer = df.hint("rebalance", partition_col).write.mode(mode).partitionBy(partition_col)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def rows_not_in(new: DataFrame, existing: DataFrame | None, cols: list[str]) -> DataFrame:
    """Rows of ``new`` with no equal row (NULLs equal) in ``existing``."""
    if existing is None:
        return new
    cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(existing[c]) for c in cols])
    return new.join(existing, cond, "left_anti")


def append_new_rows(spark: SparkSession, rows: DataFrame, target: str, cols: list[str],
                    partition_col: str = "day") -> None:
    """Append the distinct rows of ``rows`` that ``target`` lacks; partitioned by ``partition_col``.

    Only the target partitions that the new rows touch are read and compared.
    """
    rows = rows.dropDuplicates(cols + [partition_col])
    existing = read_if_exists(spark, target)
    if existing is not None:
        existing = in_partitions_of(existing, rows, partition_col)
    fresh = rows_not_in(rows, existing, cols + [partition_col]) if existing is not None else rows
    write_by_day(fresh.select(*cols, partition_col), target, "append", partition_col)


def product_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the product dimension table with exactly the given product rows."""
    ensure_utc(spark)
    target = job_table_path(spark, root, "product_dimension")
    products = read_checked(spark, table_path(root, "products"), SCHEMAS["products"])
    products.write.mode("overwrite").parquet(target)
    return spark.read.schema(SCHEMAS["products"]).parquet(target)


FILE_KEY = ["file", "length", "modificationTime"]


def parquet_files(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Parquet files at ``source`` with their size and time (``FILE_KEY``); contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return found.where(F.col("path").endswith(".parquet")).select(F.col("path").alias("file"), *FILE_KEY[1:])


def unprocessed_files(spark: SparkSession, source: str | list[str], log_path: str) -> DataFrame:
    """Files of ``source`` that the log lacks; a file rewritten under its old name counts as new."""
    found = parquet_files(spark, source)
    log = read_if_exists(spark, log_path)
    return found if log is None else found.join(log, FILE_KEY, "left_anti")


def record_files(files: DataFrame, log_path: str) -> None:
    files.write.mode("append").parquet(log_path)


def load_transfers(spark: SparkSession, source: str | list[str], target: str) -> None:
    """Append the transfer logs of new files to the day-partitioned row table ``target``.

    Only source files not yet in the processed-file log (``<target>_files``)
    are read, so a run costs the new files, not the whole history.  Each new
    file must match the declared schema exactly.  Every distinct row is kept
    once; the anti join also covers a run that stopped before it logged its
    files, and logs repeated across files.  Rows whose value is NULL are also
    listed in ``<target>_quarantine`` with a reason.

    All jobs over transfers load their files into one such table, whichever
    comes first; only one of them may load at a time.
    """
    ensure_utc(spark)
    new = materialise(unprocessed_files(spark, source, f"{target}_files"))
    if new_files := sorted(r["file"] for r in new.collect()):
        rows = (read_checked(spark, new_files, SCHEMAS["token_transfers"])
                .withColumn("day", F.to_date("evt_block_time")))
        bad = rows.filter(F.col("value").isNull()).withColumn("reason", F.lit(BAD_VALUE))
        append_new_rows(spark, bad, f"{target}_quarantine", TRANSFER_COLUMNS + ["reason"])
        append_new_rows(spark, rows, target, TRANSFER_COLUMNS)
        record_files(new, f"{target}_files")


def transfer_table(spark: SparkSession, root: str) -> str:
    """Path of the one row table that all jobs over the transfers of ``root`` share."""
    return job_table_path(spark, root, "transfers")


def ingest_transfers(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load transfer logs into the row table ``target``; return its rows with a decoded value."""
    load_transfers(spark, source, target)
    rows = read_or_empty(spark, target, SCHEMAS["token_transfers"])
    return rows.filter(F.col("value").isNotNull()).select(*TRANSFER_COLUMNS, "day")


def transfers_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the transfer logs of ``root`` into its clean day-partitioned table."""
    return ingest_transfers(spark, table_path(root, "token_transfers"), transfer_table(spark, root))


def daily_transfer_totals(rows: DataFrame) -> DataFrame:
    """Per token and day: distinct rows, exact raw volume, NULL values, distinct senders."""
    per_sender = rows.groupBy(F.col("contract_address").alias("token"), "day", "from_address").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("value").alias("_v"),
        F.sum(F.col("value").isNull().cast("int")).alias("_z"),
        F.sum(F.col("value").isNotNull().cast("int")).alias("_nv"))
    out = per_sender.groupBy("token", "day").agg(
        F.sum("_n").cast("bigint").alias("transfers"),
        # A sender group whose exact sum overflowed makes the day's volume NULL.
        F.when(F.sum(F.when(F.col("_v").isNull() & (F.col("_nv") > 0), 1).otherwise(0)) > 0, F.lit(None))
        .otherwise(exact_sum("_v")).alias("volume"),
        F.sum("_z").cast("bigint").alias("null_values"),
        F.count(F.lit(1)).cast("bigint").alias("senders"))
    return out


def update_daily_transfer_totals(spark: SparkSession, files: list[str], rows_table: str, target: str) -> DataFrame:
    """Fold new transfer files into per-day totals, rewriting only the days they touch.

    The files' rows are loaded into ``rows_table``, unless another job did so.
    ``target`` holds the totals, partitioned by day, and ``<target>_files`` names
    the files that they include.
    """
    ensure_utc(spark)
    new = materialise(unprocessed_files(spark, files, f"{target}_files"))
    if new_files := sorted(r["file"] for r in new.collect()):
        load_transfers(spark, new_files, rows_table)
        rewrite_days(spark, new_files, rows_table, daily_transfer_totals, target)
        record_files(new, f"{target}_files")
    return spark.read.parquet(target).select("token", "day", "transfers", "volume", "null_values", "senders")


def rewrite_days(spark: SparkSession, files: list[str], rows_table: str, totals: Callable[[DataFrame], DataFrame],
                 target: str) -> None:
    """Compute ``totals`` anew for the days that ``files`` touch, and replace those partitions of ``target``."""
    days = (spark.read.schema(SCHEMAS["token_transfers"]).parquet(*files)
            .select(F.to_date("evt_block_time").alias("day")))
    write_by_day(totals(in_partitions_of(spark.read.parquet(rows_table), days)), target, "overwrite")


def transfers_daily_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Keep per-token daily transfer totals current with the files of ``root``."""
    files = sorted(read_table(spark, root, "token_transfers").inputFiles())
    return update_daily_transfer_totals(spark, files, transfer_table(spark, root),
                                        job_table_path(spark, root, "transfers_daily"))


BALANCE_KEY = ["day", "wallet_address", "token_address"]
BALANCE_COLUMNS = [f.name for f in SCHEMAS["balances_daily"].fields]


def note_merge(spark: SparkSession, target: str, state: str) -> None:
    row = spark.range(1).select(F.lit(state).alias("state"))
    row.write.mode("append").parquet(f"{target}_log")


def finish_merge(spark: SparkSession, target: str) -> None:
    """Replace the target's partitions by the staged ones, unless that was done already."""
    log = read_if_exists(spark, f"{target}_log")
    if log is not None and log.where("state = 'staged'").count() > log.where("state = 'done'").count():
        write_by_day(spark.read.parquet(f"{target}_staged"), target, "overwrite", "part")
        note_merge(spark, target, "done")


def merge_balances(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Upsert balance snapshots into ``target`` keyed by (day, wallet, token).

    Of several update rows for a key the kept one has the largest amount,
    then a non-NULL amount_raw, then the larger amount_raw.  Only the day
    partitions the updates touch are rewritten.

    The merged partitions are first written whole to ``<target>_staged`` and
    noted in ``<target>_log``.  A run that stops while it replaces the target's
    partitions loses nothing: the next one finds the note and replaces them.
    """
    ensure_utc(spark)
    finish_merge(spark, target)
    pick = F.max(F.struct(F.col("amount"), F.col("amount_raw").isNotNull().alias("_has_raw"),
                          F.col("amount_raw"))).alias("_p")
    chosen = updates.groupBy(*BALANCE_KEY).agg(pick).select(
        *BALANCE_KEY, F.col("_p.amount_raw").alias("amount_raw"), F.col("_p.amount").alias("amount"))
    chosen = chosen.withColumn("part", F.to_date("day"))
    existing = read_if_exists(spark, target)
    if existing is not None:
        kept = (in_partitions_of(existing, chosen, "part")
                .join(chosen.select(*BALANCE_KEY), on=BALANCE_KEY, how="left_anti"))
        chosen = chosen.unionByName(kept.select(*chosen.columns))
    chosen.write.mode("overwrite").parquet(f"{target}_staged")
    note_merge(spark, target, "staged")
    finish_merge(spark, target)
    return spark.read.parquet(target).select(*BALANCE_COLUMNS)


def balances_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the balance snapshots of ``root`` into its balance table."""
    return merge_balances(spark, read_table(spark, root, "balances_daily"),
                          job_table_path(spark, root, "balances"))
