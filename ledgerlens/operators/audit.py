"""Audit of the event tables before the daily jobs run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns with the transaction hash and the time of each event table.
EVENT_COLUMNS = {
    "token_transfers": ("evt_tx_hash", "evt_block_time"),
    "issuance_logs": ("evt_tx_hash", "evt_block_time"),
    "router_logs": ("evt_tx_hash", "evt_block_time"),
    "pool_logs": ("evt_tx_hash", "evt_block_time"),
    "dex_trades": ("tx_hash", "block_time"),
    "protocol_logs": ("evt_tx_hash", "evt_block_time"),
}


def audit_events(events: DataFrame, name: str, chain_txs: DataFrame) -> DataFrame:
    """One row for an event table: repeats, and distinct events without, of a failed or at another time than their transaction."""
    tx_hash, time = EVENT_COLUMNS[name]
    rows = events.groupBy(*events.columns).agg(F.count("*").alias("_n")).select(
        F.col(tx_hash).alias("hash"), F.col(time).alias("at"), "_n")
    txs = chain_txs.select("hash", "success", F.col("block_time").alias("_mined"))
    days = rows.join(txs, "hash", "left").groupBy(F.to_date("at").alias("day")).agg(
        F.sum("_n").alias("n"), F.count("*").alias("kinds"), F.count_if(F.col("success").isNull()).alias("orphans"),
        F.count_if(~F.col("success")).alias("failed"), F.count_if(F.col("at") != F.col("_mined")).alias("misdated"),
        F.min("at").alias("first_at"), F.max("at").alias("last_at"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    span = F.datediff(F.max("day"), F.min("day")) + 1 - F.count("day")
    return days.agg(total("n").alias("row_count"), (total("n") - total("kinds")).alias("repeats"),
                    *[total(c).alias(c) for c in ("orphans", "failed", "misdated")],
                    F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                    F.coalesce(span, F.lit(0)).cast("bigint").alias("empty_days")).select(F.lit(name).alias("table_name"), "*")


def event_log_audit(tables: dict[str, DataFrame], chain_txs: DataFrame) -> DataFrame:
    """:func:`audit_events` of every table in ``tables``."""
    return reduce(DataFrame.unionByName, [audit_events(rows, name, chain_txs) for name, rows in tables.items()])
