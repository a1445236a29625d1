"""Wallet cohorts of one product: ledger, bot filter, exposure, grid, retention.

The chain is built once and shared:

``wallet_movements`` -> ``round_trip_wallets`` -> ``running_exposure`` ->
``wallet_cohorts`` -> ``daily_wallet_balance`` (dense wallet x day grid) ->
``mature_cohort_days`` -> ``cohort_retention`` / ``holder_growth`` /
``repeat_buyers``.

Scale notes: the ledger is one scan of the transfers exploded into two
legs; the running exposure is computed on per-(address, minute) totals with
the two-level running total, so one very active wallet never sorts all of
its movements in one task; the grid is generated per wallet with
``sequence`` (no cross join) and joined to daily amounts through a union
and an aggregate on (address, day).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.lookups import normalised_label_type
from ledgerlens.functions.timeseries import running_total, spine
from ledgerlens.functions.units import ZERO_ADDRESS, scale
from ledgerlens.operators.transfers import valued_transfers

MOVEMENT_COLUMNS = ["address", "evt_block_minute", "amount", "type", "evt_tx_hash"]


def contract_addresses(labels: DataFrame) -> DataFrame:
    """Distinct addresses labelled as contracts (label type compared without case or padding)."""
    return labels.filter(normalised_label_type() == "contract").select("address").dropDuplicates()


def wallet_movements(transfers: DataFrame, pool_logs: DataFrame, chain_txs: DataFrame, labels: DataFrame,
                     product: bytes, pool: bytes, decimals: int = 18) -> DataFrame:
    """Double-entry ledger of product units per wallet.

    Transfers give -value to the sender and +value to the receiver; pool
    mints and burns give the transaction sender +amount0 / -amount0.
    Addresses labelled as contracts and the zero address are dropped.
    """
    moves = valued_transfers(transfers.filter(F.col("contract_address") == F.lit(product)))
    units = scale("value", decimals)
    legs = moves.select(
        F.date_trunc("minute", "evt_block_time").alias("evt_block_minute"), "evt_tx_hash",
        F.explode(F.array(
            F.struct(F.col("from_address").alias("address"), (-units).alias("amount")),
            F.struct(F.col("to_address").alias("address"), units.alias("amount")),
        )).alias("_l")).select(F.col("_l.address").alias("address"), "evt_block_minute",
                               F.col("_l.amount").alias("amount"), F.lit("transfer").alias("type"), "evt_tx_hash")
    lp = (pool_logs.filter((F.col("contract_address") == F.lit(pool)) & F.col("event_name").isin("mint", "burn"))
          .dropDuplicates())
    txs = chain_txs.select(F.col("hash").alias("evt_tx_hash"), F.col("from_address").alias("address"))
    is_mint = F.col("event_name") == "mint"
    lp_rows = lp.join(txs, on="evt_tx_hash", how="inner").select(
        "address", F.date_trunc("minute", "evt_block_time").alias("evt_block_minute"),
        (F.when(is_mint, 1.0).otherwise(-1.0) * scale("amount0", decimals)).alias("amount"),
        F.when(is_mint, "uniswapv3_add").otherwise("uniswapv3_remove").alias("type"), "evt_tx_hash")
    ledger = legs.unionByName(lp_rows).filter(F.col("address") != F.lit(ZERO_ADDRESS))
    return ledger.join(contract_addresses(labels), on="address", how="left_anti").select(*MOVEMENT_COLUMNS)


def round_trip_wallets(movements: DataFrame, eps: float = 1e-14, min_moves: int = 2) -> DataFrame:
    """Addresses with a day of at least ``min_moves`` movements netting to at most ``eps``."""
    days = movements.groupBy("address", F.to_date("evt_block_minute").alias("day")).agg(
        F.sum("amount").alias("net"), F.count(F.lit(1)).alias("moves"))
    return (days.filter((F.col("net") <= eps) & (F.col("moves") >= min_moves) & F.col("address").isNotNull())
            .select("address").dropDuplicates())


def running_exposure(movements: DataFrame, flagged: DataFrame) -> DataFrame:
    """Running units of each non-flagged wallet at every movement (same-minute movements share it)."""
    kept = movements.join(flagged, on="address", how="left_anti")
    per_minute = kept.groupBy("address", "evt_block_minute").agg(F.sum("amount").alias("_m"))
    run = running_total(per_minute, ["address"], "evt_block_minute", ["_m"], ["running_exposure"], by_day=True)
    return kept.join(run.drop("_m"), on=["address", "evt_block_minute"], how="inner").select(
        "address", F.col("evt_block_minute").alias("dt"), "amount", "type", "evt_tx_hash", "running_exposure")


def exposure_bucket(peak, breaks: tuple[float, float, float] = (10, 50, 250)):
    low, mid, high = breaks
    return (F.when(peak >= high, F.lit(f"{high:g}+"))
            .when(peak >= mid, F.lit(f"{mid:g}-{high - 1:g}"))
            .when(peak >= low, F.lit(f"{low:g}-{mid - 1:g}"))
            .otherwise(F.lit(f"<{low:g}")))


def wallet_cohorts(exposure: DataFrame, breaks: tuple[float, float, float] = (10, 50, 250)) -> DataFrame:
    """First day, monthly cohort label (e.g. ``Mar 2022``) and peak-exposure bucket per wallet."""
    per = exposure.groupBy("address").agg(F.min("dt").alias("_first"), F.max("running_exposure").alias("_peak"))
    return per.select(
        "address", F.to_date("_first").alias("start_dt"), F.date_format("_first", "MMM yyyy").alias("cohort"),
        F.trunc(F.to_date("_first"), "month").alias("cohort_month"),
        exposure_bucket(F.col("_peak"), breaks).alias("exposure"))


def daily_wallet_balance(exposure: DataFrame, cohorts: DataFrame, spine_start: str, as_of: str) -> DataFrame:
    """Dense wallet x day grid with daily net, running balance and day ordinal.

    Each wallet's grid starts at the later of its first day and
    ``spine_start``; movements before the grid's first day are not counted.
    Daily amounts (only days from ``spine_start`` to ``as_of``, which every
    wallet's grid covers) and grid rows are unioned and read with one
    window per wallet ordered by (day, amount before grid row): the dense
    grid is shuffled once, by wallet.
    """
    start, end = F.lit(spine_start).cast("date"), F.lit(as_of).cast("date")
    first = F.greatest(F.col("start_dt"), start)
    starts = cohorts.select("address", "cohort", "exposure", first.alias("_first"))
    grid = spine(starts, ["address", "cohort", "exposure"], "_first", end, "day",
                 out_col="dt").withColumn("_side", F.lit(1))
    daily = (exposure.withColumn("_day", F.to_date("dt")).filter((F.col("_day") >= start) & (F.col("_day") <= end))
             .groupBy("address", F.col("_day").alias("dt")).agg(F.sum("amount").alias("_amt"))
             .withColumn("_side", F.lit(0)))
    rows = daily.unionByName(grid, allowMissingColumns=True)
    order = Window.partitionBy("address").orderBy("dt", "_side")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    same_day = (F.lag("_side").over(order) == 0) & (F.lag("dt").over(order) == F.col("dt"))
    out = rows.select(
        "address", "dt", "_side", "cohort", "exposure",
        F.when(same_day, F.lag("_amt").over(order)).otherwise(F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum("_amt").over(upto), F.lit(0.0)).alias("running_amount"),
        F.sum("_side").over(upto).cast("int").alias("day"))
    return out.filter(F.col("_side") == 1).select("address", "dt", "amount", "running_amount", "day", "cohort",
                                                  "exposure")


def trim_to_mature_days(grid: DataFrame, min_balance: float = 0.01, frac: str = "0.85") -> DataFrame:
    """Grid rows with ``day`` <= round(max day of the cohort x frac), halves up, plus ``retained``."""
    limits = grid.groupBy("cohort").agg(
        F.round(F.max("day").cast("decimal(18,0)") * F.lit(Decimal(frac)), 0).cast("int").alias("_limit"))
    # One row per monthly cohort: bounded by the months of the data span.
    kept = grid.join(F.broadcast(limits), on="cohort", how="inner").filter(F.col("day") <= F.col("_limit"))
    return kept.withColumn("retained", (F.col("running_amount") > min_balance).cast("int")).drop("_limit")


def mature_cohort_days(grid: DataFrame, min_balance: float = 0.01, frac: str = "0.85",
                       week_rows: int = 8) -> DataFrame:
    """Mature grid rows with ``retained`` and ``retained_week`` (any retained in the last 8 rows)."""
    kept = trim_to_mature_days(grid, min_balance, frac)
    w = Window.partitionBy("address").orderBy("dt").rowsBetween(-(week_rows - 1), 0)
    return kept.select("address", "dt", "amount", "running_amount", "day", "cohort", "exposure", "retained",
                       F.max("retained").over(w).alias("retained_week"))


def cohort_retention(mature: DataFrame) -> DataFrame:
    """Share of each monthly cohort's wallets still holding, per day since start."""
    out = mature.groupBy("cohort", "day").agg(F.avg("retained").alias("retention"))
    return out.select("cohort", F.to_date(F.col("cohort"), "MMM yyyy").alias("cohort_month"), "day", "retention")


def holder_growth(mature: DataFrame) -> DataFrame:
    """First date and distinct wallets per exposure bucket and cohort."""
    per_wallet = mature.groupBy("exposure", "cohort", "address").agg(F.min("dt").alias("_first"))
    return per_wallet.groupBy("exposure", "cohort").agg(
        F.min("_first").alias("first_dt"), F.count(F.lit(1)).alias("wallets"))


def repeat_buyers(grid: DataFrame, cap: int = 5, min_balance: float = 0.01, frac: str = "0.85") -> DataFrame:
    """Wallets per day by buy days so far (first day or balance increase), capped at ``cap``+."""
    kept = trim_to_mature_days(grid, min_balance, frac)
    w = Window.partitionBy("address").orderBy("dt")
    prev = F.lag("running_amount").over(w)
    buy = F.when(prev.isNull() | (F.col("running_amount") > prev), 1).otherwise(0)
    flagged = kept.withColumn("_buy", buy)
    counted = flagged.withColumn("_buys", F.sum("_buy").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    label = F.when(F.col("_buys") >= cap, F.lit(f"{cap}+")).otherwise(F.col("_buys").cast("string"))
    return counted.groupBy("dt", label.alias("buys")).agg(F.count(F.lit(1)).alias("wallets"))


def holder_pnl(movements: DataFrame, feed: DataFrame, as_of_hour: str) -> DataFrame:
    """Mark-to-market result of every wallet in the product, from its ledger.

    Each movement of the double-entry ledger is valued at the product's
    USD price of its hour (``feed``: one row per hour with ``usd_price``,
    gaps already filled): units received are cost, units sent are
    proceeds, and the units held at the end are valued at the price of
    ``as_of_hour``.  ``pnl_usd`` = value + proceeds - cost.  Every term
    is a sum, so the job is one aggregation per wallet, combined
    map-side for very active wallets.  A wallet with a movement in an
    hour without a price (``unpriced_moves`` > 0) gets NULL cost,
    proceeds and result instead of an understated one.
    """
    prices = feed.select("hour", F.col("usd_price").alias("_price"))
    priced = movements.select("address", "amount", F.date_trunc("hour", "evt_block_minute").alias("hour")) \
        .join(prices, on="hour", how="left")
    gained = F.when(F.col("amount") > 0, F.col("amount")).otherwise(0.0)
    given = F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0.0)
    per = priced.groupBy("address").agg(
        F.sum("amount").alias("units"), F.sum(gained).alias("received_units"), F.sum(given).alias("sent_units"),
        F.sum(gained * F.col("_price")).alias("_cost"), F.sum(given * F.col("_price")).alias("_proceeds"),
        F.sum(F.col("_price").isNull().cast("int")).cast("bigint").alias("unpriced_moves"),
        F.count(F.lit(1)).cast("bigint").alias("moves"))
    # The as-of price is a global aggregate (exactly one row): a scalar subquery, not a join.
    end_price = (prices.filter(F.col("hour") == F.lit(as_of_hour).cast("timestamp"))
                 .agg(F.max("_price")).scalar())
    out = per.withColumn("end_price", end_price)
    complete = F.col("unpriced_moves") == 0
    cost = F.when(complete, F.col("_cost"))
    proceeds = F.when(complete, F.col("_proceeds"))
    value = F.col("units") * F.col("end_price")
    return out.select("address", "units", "received_units", "sent_units", cost.alias("cost_usd"),
                      proceeds.alias("proceeds_usd"), value.alias("value_usd"),
                      (value + proceeds - cost).alias("pnl_usd"), "moves", "unpriced_moves")


def wallet_holding_periods(exposure: DataFrame, cohorts: DataFrame, spine_start: str, as_of: str,
                           min_balance: float = 0.01) -> DataFrame:
    """First holding period of each wallet between ``spine_start`` and ``as_of``.

    A day counts as holding when the running balance is above
    ``min_balance`` (the retention rule).  ``first_held_dt`` is the first
    holding day (NULL if the wallet never held), ``exit_dt`` the first later
    day that is not holding (NULL while the first period lasts),
    ``days_held`` the days from ``first_held_dt`` to the exit, or to ``as_of``
    inclusive for a period still running (0 if never held), and
    ``still_holding`` whether the last day holds.  A balance only changes on
    days with movements, so only those days are read, not every day.
    """
    start, end = F.lit(spine_start).cast("date"), F.lit(as_of).cast("date")
    known = cohorts.select("address", "cohort", "exposure", F.greatest("start_dt", start).alias("start_dt")).filter(
        F.col("start_dt") <= end)
    moved = exposure.select("address", F.to_date("dt").alias("dt"), "amount").filter(F.col("dt").between(start, end))
    # Wallets that moved before the first day start with an empty balance.
    opening = known.select("address", F.col("start_dt").alias("dt"), F.lit(0.0).alias("amount"))
    daily = moved.unionByName(opening).groupBy("address", "dt").agg(F.sum("amount").alias("_amt"))
    order = Window.partitionBy("address").orderBy("dt")
    balance = daily.select("address", "dt", F.sum("_amt").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_units"))
    balance = balance.withColumn("_h", F.col("_units") > min_balance)
    before = F.max(F.col("_h").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    per = balance.withColumn("_before", before).groupBy("address").agg(
        F.min(F.when(F.col("_h"), F.col("dt"))).alias("first_held_dt"),
        F.min(F.when(~F.col("_h") & (F.col("_before") == 1), F.col("dt"))).alias("exit_dt"),
        F.max_by("_h", "dt").alias("still_holding"), F.max("_units").alias("peak_amount"))
    held = (F.when(F.col("first_held_dt").isNull(), F.lit(0))
            .when(F.col("exit_dt").isNotNull(), F.datediff("exit_dt", "first_held_dt"))
            .otherwise(F.datediff(end, "first_held_dt") + 1))
    return known.join(per, "address").select("address", "cohort", "exposure", "start_dt", "first_held_dt", "exit_dt",
                                             held.alias("days_held"), "still_holding", "peak_amount")
