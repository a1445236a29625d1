"""Rates and yields: borrow-rate medians, staking APY, as-of fill, leveraged yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import as_of_lookup

# Lending-pool rates are fixed-point numbers with 27 decimals (1e27 = 100 %).
RAY = 1e27


def borrow_rates(protocol_logs: DataFrame) -> DataFrame:
    """Distinct Borrow logs with reserve, rate mode and rate as a fraction."""
    rows = protocol_logs.filter(F.col("event_name") == "Borrow").dropDuplicates()
    return rows.select(
        F.col("args.reserve").alias("reserve"), F.col("args.rate_mode").alias("rate_mode"),
        F.to_date("evt_block_time").alias("day"),
        (F.col("args.borrow_rate").cast("double") / F.lit(RAY)).alias("rate"))


def median_borrow_rate_daily(protocol_logs: DataFrame, reserve: bytes, rate_mode: str = "2",
                             start: str | None = None) -> DataFrame:
    """Exact discrete daily median rate (an actual observed rate) of one reserve and mode."""
    rates = (borrow_rates(protocol_logs)
             .filter((F.col("reserve") == F.lit(reserve)) & (F.col("rate_mode") == rate_mode)
                     & F.col("rate").isNotNull()))
    if start is not None:
        rates = rates.filter(F.col("day") >= F.lit(start).cast("date"))
    return rates.groupBy("day").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rate)").alias("median_rate"),
        F.count(F.lit(1)).alias("borrows"))


def median_borrow_rate_approx(protocol_logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate daily median per reserve and rate mode (rank error <= n / accuracy).

    The quantile sketch of a large group grows with ``accuracy``; 1000 gives
    a rank error of at most 0.1% of the group, ten times inside the 1% the
    dashboards accept, while keeping each group's partial state small.
    """
    rates = borrow_rates(protocol_logs)
    return rates.groupBy("reserve", "rate_mode", "day").agg(
        F.percentile_approx("rate", 0.5, accuracy).alias("median_rate"),
        F.count(F.lit(1)).alias("borrows"))


def staking_share_apy(protocol_logs: DataFrame, start: str | None = None, periods: int = 365) -> DataFrame:
    """Pooled assets per share of each oracle report and the annualised change.

    Of several rows for a report the first by log index, contract and amounts
    counts.  apy = (rate / previous rate)^periods - 1 in report order (time, then tx
    hash).  Reports arrive about daily, so the ordered window holds one row
    per report of the whole history.
    """
    reports = protocol_logs.filter(F.col("event_name") == "PostTotalShares").dropDuplicates()
    if start is not None:
        reports = reports.filter(F.col("evt_block_time") >= F.lit(start).cast("timestamp"))
    order = ["evt_index", "contract_address", "args.total_pooled", "args.total_shares"]
    first = F.struct(*[x for k, c in enumerate(order) for x in (F.col(c).isNull().alias(f"n{k}"), F.col(c).alias(f"c{k}"))])
    reports = reports.groupBy("evt_block_time", "evt_tx_hash").agg(F.min(first).alias("_r"))
    shares = F.col("_r.c3").cast("double")
    rated = reports.select("evt_block_time", "evt_tx_hash",
                           F.when(shares != 0, F.col("_r.c2").cast("double") / shares).alias("rate"))
    w = Window.orderBy("evt_block_time", "evt_tx_hash")
    prev = F.lag("rate").over(w)
    return rated.select("evt_block_time", "evt_tx_hash", "rate",
                        F.when(prev != 0, F.pow(F.col("rate") / prev, F.lit(float(periods))) - 1).alias("apy"))


def day_spine(start: str, end: str, spark_df: DataFrame) -> DataFrame:
    """One row per date from ``start`` to ``end`` (built on ``spark_df``'s session)."""
    return spark_df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))


def as_of_fill(days: DataFrame, apy: DataFrame, medians: DataFrame) -> DataFrame:
    """For each day, apy of the latest report on or before it and the latest daily median rate.

    The latest report is taken whole, so a NULL apy is returned as NULL
    rather than replaced by an older value.
    """
    reports = apy.select(F.to_date("evt_block_time").alias("day"), "evt_block_time", "evt_tx_hash", "apy")
    with_apy = as_of_lookup(days, reports, [], "day", ["apy"], order_cols=["evt_block_time", "evt_tx_hash"])
    rates = medians.select("day", F.col("median_rate").alias("borrow_rate"))
    return as_of_lookup(with_apy, rates, [], "day", ["borrow_rate"]).select("day", "apy", "borrow_rate")


def leveraged_staking_yield(leverage: DataFrame, filled: DataFrame) -> DataFrame:
    """(L - 1)(y - r) + y and (L - 1)(y - r) per leverage day, raw and in percent."""
    joined = leverage.select("day", "leverage").join(filled, on="day", how="left")
    y, r, lev = F.col("apy"), F.col("borrow_rate"), F.col("leverage")
    excess = (lev - 1) * (y - r)
    return joined.select(
        "day", y.alias("staking_apy"), r.alias("borrow_rate"), lev.alias("leverage"),
        (excess + y).alias("product_yield"), excess.alias("excess_yield"),
        ((excess + y) * 100).alias("product_yield_pct"), (excess * 100).alias("excess_yield_pct"),
    ).orderBy("day")
