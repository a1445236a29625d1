"""Streaming issuance event table: issue/redeem logs and router logs as two streams.

Both logs are read as streams and unioned into one micro-batch stream.
Each batch appends its distinct rows to two month-partitioned stores (the
issuance logs and the router logs) and then recomputes the normalised
events of the affected months from the stores, overwriting those month
partitions of the event table.  A router log marks events of its own day
and of the day before as affected, so a router row that arrives in a
later batch (up to a day after the event) turns the event's route type
into ``Exchange``.  Issuance logs are product-level events (a small
stream), so month partitions keep the tables to few files.  Replayed batches add nothing to the stores and
recompute the same partitions, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.issuance import EVENT_COLUMNS, issuance_events
from ledgerlens.plans.storage import job_table_path
from ledgerlens.plans.tables import append_new_rows, in_partitions_of, read_or_empty, write_by_day
from ledgerlens.session import ensure_utc
from ledgerlens.sources import SCHEMAS, read_stream, read_table, table_path
from ledgerlens.streaming.transfers_stream import run_available

ISSUANCE_COLUMNS = [f.name for f in SCHEMAS["issuance_logs"].fields]
ROUTER_COLUMNS = [f.name for f in SCHEMAS["router_logs"].fields]
# How much later than its issuance log a router log may arrive and still match.
ROUTER_LAG_DAYS = 1


def tagged_stream(spark: SparkSession, name: str, source: str, kind: str) -> DataFrame:
    stream = read_stream(spark, source, SCHEMAS[name])
    return stream.withColumn("_kind", F.lit(kind)).withColumn("month", month_of(F.col("evt_block_time")))


def month_of(ts):
    return F.trunc(F.to_date(ts), "month")


def maintain_issuance_events(spark: SparkSession, issuance_source: str, router_source: str, products: DataFrame,
                             state: str, target: str, checkpoint: str) -> DataFrame:
    """Keep the normalised issuance event table current with both log streams."""
    ensure_utc(spark)
    logs_store, routers_store = f"{state}/issuance_logs", f"{state}/router_logs"
    stream = tagged_stream(spark, "issuance_logs", issuance_source, "issuance").unionByName(
        tagged_stream(spark, "router_logs", router_source, "router"), allowMissingColumns=True)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        logs = batch.filter(F.col("_kind") == "issuance").select(*ISSUANCE_COLUMNS, "month")
        routers = batch.filter(F.col("_kind") == "router").select(*ROUTER_COLUMNS, "month")
        append_new_rows(session, logs, logs_store, ISSUANCE_COLUMNS, "month")
        append_new_rows(session, routers, routers_store, ROUTER_COLUMNS, "month")
        lagged = F.date_sub(F.to_date("evt_block_time"), ROUTER_LAG_DAYS)
        affected = logs.select("month").unionByName(
            routers.select(F.explode(F.array(F.col("month"), F.trunc(lagged, "month"))).alias("month"))
        ).distinct().persist()
        batch.unpersist()
        stored_logs = in_partitions_of(
            read_or_empty(session, logs_store, SCHEMAS["issuance_logs"], "month"), affected, "month")
        # Router logs of an affected month and of the month after it can match.
        router_months = affected.select(
            F.explode(F.array(F.col("month"), F.add_months("month", 1))).alias("month")).distinct()
        stored_routers = in_partitions_of(
            read_or_empty(session, routers_store, SCHEMAS["router_logs"], "month"), router_months, "month")
        events = issuance_events(stored_logs.select(*ISSUANCE_COLUMNS), products,
                                 stored_routers.select(*ROUTER_COLUMNS))
        write_by_day(events.withColumn("month", month_of(F.col("evt_block_time"))), target, "overwrite", "month")
        affected.unpersist()

    run_available(stream, handle, checkpoint, "issuance_events_stream")
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def issuance_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the issuance and router logs of ``root`` into its issuance event table."""
    base = job_table_path(spark, root, "issuance_events_stream")
    return maintain_issuance_events(
        spark, table_path(root, "issuance_logs"), table_path(root, "router_logs"),
        read_table(spark, root, "products"), f"{base}/state", f"{base}/events", f"{base}/_checkpoint")
