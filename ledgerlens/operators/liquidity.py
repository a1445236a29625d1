"""Liquidity pools: swap volume, reserves, LP providers, staking, incentives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import running_total, spine
from ledgerlens.functions.units import ZERO_ADDRESS, exact_running_sum, exact_sub, exact_sum, scale
from ledgerlens.operators.transfers import raw_zero, valued_transfers


def pool_swap_volume_daily(pool_logs: DataFrame) -> DataFrame:
    """Daily swap count and raw amounts in / out per pool (exact sums)."""
    swaps = pool_logs.filter(F.col("event_name") == "swap").dropDuplicates()

    def part(col: str, sign: int):
        c = F.col(col)
        return exact_sum(F.when(c * sign > 0, c * sign).otherwise(raw_zero()))

    return swaps.groupBy(F.col("contract_address").alias("pool"), F.to_date("evt_block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("swaps"),
        part("amount0", 1).alias("amount0_in"), part("amount0", -1).alias("amount0_out"),
        part("amount1", 1).alias("amount1_in"), part("amount1", -1).alias("amount1_out"))


def pool_reserves_daily(pool_logs: DataFrame, as_of: str) -> DataFrame:
    """Running raw reserves of every pool at each day's end, from its first event day to ``as_of``."""
    rows = pool_logs.dropDuplicates()
    sign = F.when(F.col("event_name") == "burn", -1).otherwise(1)
    changes = rows.filter(F.col("event_name").isin("swap", "mint", "burn")).groupBy(
        F.col("contract_address").alias("pool"), F.to_date("evt_block_time").alias("day")).agg(
        exact_sum(F.col("amount0") * sign).alias("_d0"), exact_sum(F.col("amount1") * sign).alias("_d1"),
        F.lit(1).alias("_fact"))
    starts = changes.groupBy("pool").agg(F.min("day").alias("_first"))
    grid = spine(starts, ["pool"], "_first", F.lit(as_of).cast("date"), "day", out_col="day")
    # Spine and change rows in one window per pool (change first within a day): the dense
    # series is shuffled once.  Spine rows add a raw zero, so only a change whose sum
    # overflowed (NULL) turns the reserve NULL from that day on.
    rows = changes.select("pool", "day", "_d0", "_d1", F.lit(0).alias("_side")).unionByName(
        grid.select("pool", "day", raw_zero().alias("_d0"), raw_zero().alias("_d1"), F.lit(1).alias("_side")))
    upto = Window.partitionBy("pool").orderBy("day", "_side").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.select("pool", "day", "_side", exact_running_sum("_d0", upto).alias("reserve0"),
                      exact_running_sum("_d1", upto).alias("reserve1"))
    return out.filter(F.col("_side") == 1).select("pool", "day", "reserve0", "reserve1")


def lp_activity_by_provider(pool_logs: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Liquidity added and removed per pool and provider (the transaction sender)."""
    events = pool_logs.filter(F.col("event_name").isin("mint", "burn")).dropDuplicates()
    txs = chain_txs.select(F.col("hash").alias("evt_tx_hash"), F.col("from_address").alias("provider"))
    joined = events.join(txs, on="evt_tx_hash", how="inner")
    is_mint = F.col("event_name") == "mint"
    out = joined.groupBy(F.col("contract_address").alias("pool"), "provider").agg(
        F.sum(is_mint.cast("int")).cast("bigint").alias("mints"),
        F.sum((~is_mint).cast("int")).cast("bigint").alias("burns"),
        exact_sum(F.when(is_mint, F.col("amount0")).otherwise(raw_zero())).alias("added0"),
        exact_sum(F.when(~is_mint, F.col("amount0")).otherwise(raw_zero())).alias("removed0"),
        F.min("evt_block_time").alias("first_at"), F.max("evt_block_time").alias("last_at"))
    return out.select("pool", "provider", "mints", "burns", "added0", "removed0",
                      exact_sub(F.col("added0"), F.col("removed0")).alias("net0"), "first_at", "last_at")


def lp_position_returns(pool_logs: DataFrame, chain_txs: DataFrame, pools: DataFrame, minute_prices: DataFrame, as_of: str) -> DataFrame:
    """What every provider's pool position is worth on ``as_of``, against having kept the tokens put in.

    ``net0`` and ``net1`` are the tokens put in less those taken out.  The position is the provider's
    share of all liquidity times the pool's reserves.  Tokens are valued at their mean price on the last day
    that has one.  A missing input, such as the decimals of an unregistered pool, gives NULL.
    """
    end = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp")
    events = pool_logs.filter((F.col("evt_block_time") < end) & F.col("event_name").isin("swap", "mint", "burn")).dropDuplicates()
    sign = F.when(F.col("event_name") == "burn", -1).otherwise(1)
    sums = [exact_sum(F.col(c) * sign) for c in ("amount0", "amount1")]
    reserves = events.groupBy(F.col("contract_address").alias("pool")).agg(*(x.alias(f"reserve{k}") for k, x in enumerate(sums)))
    txs = chain_txs.select(F.col("hash").alias("evt_tx_hash"), F.col("from_address").alias("provider"))
    own = (events.filter("event_name != 'swap'").join(txs, "evt_tx_hash").groupBy(F.col("contract_address").alias("pool"), "provider")
           .agg(*(x.alias(f"raw{k}") for k, x in enumerate(sums)), exact_sum(F.coalesce("liquidity", raw_zero()) * sign).alias("liquidity")))
    every = exact_sum("liquidity").over(Window.partitionBy("pool"))
    share = F.when(every != 0, F.col("liquidity").cast("double") / every.cast("double"))
    rows = own.withColumn("pool_share", share).join(reserves, "pool")
    rows = rows.join(pools.select(F.col("pool_address").alias("pool"), "token0_address", "token1_address", "token0_decimals", "token1_decimals"), "pool", "left")
    daily = (minute_prices.filter((F.col("minute") < end) & F.col("price").isNotNull() & F.col("contract_address").isNotNull()).dropDuplicates()
             .groupBy("contract_address", F.to_date("minute").alias("day")).agg(F.avg("price").alias("price")))
    latest = daily.groupBy("contract_address").agg(F.max_by("price", "day").alias("price"))
    for k in "01":
        rows = rows.join(latest.select(F.col("contract_address").alias(f"token{k}_address"), F.col("price").alias(f"price{k}")), f"token{k}_address", "left")
        decimals = F.col(f"token{k}_decimals")
        rows = rows.withColumn(f"net{k}", scale(f"raw{k}", decimals)).withColumn(
            f"position{k}", F.col("pool_share") * scale(f"reserve{k}", decimals))
    held, position = (F.col(f"{x}0") * F.col("price0") + F.col(f"{x}1") * F.col("price1") for x in ("net", "position"))
    return rows.select("pool", "provider", "net0", "net1", "pool_share", "position0", "position1", held.alias("held_usd"),
                       position.alias("position_usd"), (position - held).alias("result_usd"))


def lp_staking_positions(transfers: DataFrame, lp_token: bytes, staking: bytes, as_of: str,
                         decimals: int = 18) -> DataFrame:
    """Staked, unstaked and current position per wallet in a staking contract."""
    stake = F.lit(staking)
    rows = valued_transfers(transfers.filter(
        (F.col("contract_address") == F.lit(lp_token)) & (F.col("evt_block_time") <= F.lit(as_of).cast("timestamp"))
        & ((F.col("to_address") == stake) | (F.col("from_address") == stake))))
    units = scale("value", decimals)
    legs = rows.select(
        F.explode(F.array(
            F.struct(F.col("from_address").alias("wallet"), units.alias("staked"), F.lit(0.0).alias("unstaked"),
                     F.col("evt_block_time").alias("stake_at"), (F.col("to_address") == stake).alias("keep")),
            F.struct(F.col("to_address").alias("wallet"), F.lit(0.0).alias("staked"), units.alias("unstaked"),
                     F.lit(None).cast("timestamp").alias("stake_at"), (F.col("from_address") == stake).alias("keep")),
        )).alias("_l")).select("_l.*").filter(F.col("keep"))
    out = legs.groupBy("wallet").agg(F.sum("staked").alias("staked"), F.sum("unstaked").alias("unstaked"),
                                     F.min("stake_at").alias("first_stake_at"))
    return out.select("wallet", "staked", "unstaked", (F.col("staked") - F.col("unstaked")).alias("position"),
                      "first_stake_at")


def incentivised_liquidity(transfers: DataFrame, balances: DataFrame, lp_token: bytes, staking: bytes,
                           pool: bytes, product: bytes, as_of: str, decimals: int = 18) -> DataFrame:
    """Daily split of the product held by a pool into staked (incentivised) and other liquidity.

    The staked share of LP tokens (running staked / running minted) is
    applied to the pool's product balance of the day.
    """
    zero, stake = F.lit(ZERO_ADDRESS), F.lit(staking)
    rows = valued_transfers(transfers.filter(F.col("contract_address") == F.lit(lp_token)))
    units = scale("value", decimals)
    daily = rows.groupBy(F.to_date("evt_block_time").alias("day")).agg(
        F.sum(F.when(F.col("from_address") == zero, units).otherwise(0.0)
              - F.when(F.col("to_address") == zero, units).otherwise(0.0)).alias("_lp"),
        F.sum(F.when(F.col("to_address") == stake, units).otherwise(0.0)
              - F.when(F.col("from_address") == stake, units).otherwise(0.0)).alias("_st"))
    start = daily.groupBy().agg(F.min("day").alias("_first")).withColumn("_k", F.lit(1))
    grid = spine(start, ["_k"], "_first", F.lit(as_of).cast("date"), "day", out_col="day").drop("_k")
    dense = (grid.unionByName(daily, allowMissingColumns=True).groupBy("day")
             .agg(F.coalesce(F.max("_lp"), F.lit(0.0)).alias("lp_net"),
                  F.coalesce(F.max("_st"), F.lit(0.0)).alias("staked_net"))
             .filter(F.col("day") <= F.lit(as_of).cast("date")))
    totals = running_total(dense.withColumn("_k", F.lit(1)), ["_k"], "day", ["lp_net", "staked_net"],
                           ["lp_total", "staked_total"]).drop("_k")
    pooled = (balances.filter((F.col("wallet_address") == F.lit(pool)) & (F.col("token_address") == F.lit(product)))
              .dropDuplicates().groupBy(F.to_date("day").alias("day")).agg(F.sum("amount").alias("pooled")))
    share = F.when(F.col("lp_total") != 0, F.col("staked_total") / F.col("lp_total"))
    out = totals.join(pooled, on="day", how="left").withColumn("share", share)
    return out.select("day", "lp_net", "staked_net", "lp_total", "staked_total", "share", "pooled",
                      (F.col("pooled") * F.col("share")).alias("incentivised"),
                      (F.col("pooled") - F.col("pooled") * F.col("share")).alias("other"))


def liquidity_rewards(transfers: DataFrame, lp_token: bytes, staking: bytes, as_of: str, budget: float, decimals: int = 18) -> DataFrame:
    """How each month's ``budget`` is shared among those who stake the LP token, by amount and time staked.

    ``stake_days`` is the stake times the days it was held within the UTC month, up to the end of ``as_of``.
    A stake below 0, which only missing transfers can cause, counts as 0.  Every wallet's
    months start from the stake carried over, so one wallet's transfers are spread over its months.
    """
    end, stake = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp"), F.lit(staking)
    rows = valued_transfers(transfers.filter(
        (F.col("contract_address") == F.lit(lp_token)) & (F.col("evt_block_time") < end)
        & ((F.col("to_address") == stake) != (F.col("from_address") == stake))))
    staked = F.col("to_address") == stake
    changes = rows.select(
        F.when(staked, F.col("from_address")).otherwise(F.col("to_address")).alias("wallet"),
        F.trunc("evt_block_time", "month").alias("month"), F.col("evt_block_time").alias("at"),
        F.when(staked, F.col("value")).otherwise(-F.col("value")).alias("change")).filter(F.col("wallet") != F.lit(ZERO_ADDRESS))
    monthly = changes.groupBy("wallet", "month").agg(exact_sum("change").alias("change"))
    months = monthly.groupBy("wallet").agg(F.min("month").alias("first")).select(
        "wallet", F.explode(F.sequence("first", F.trunc(F.lit(as_of).cast("date"), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = Window.partitionBy("wallet").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = months.join(monthly, ["wallet", "month"], "left").select(
        "wallet", "month", F.col("month").cast("timestamp").alias("at"),
        F.coalesce(exact_running_sum(F.coalesce("change", raw_zero()), before), raw_zero()).alias("change"))
    in_time = Window.partitionBy("wallet", "month").orderBy("at")
    month_end = F.least(F.add_months("month", 1).cast("timestamp"), end)
    until = F.coalesce(F.lead("at").over(in_time), month_end)
    held = changes.unionByName(opening).select(
        "wallet", "month", scale(exact_running_sum("change", in_time.rangeBetween(Window.unboundedPreceding, 0)), decimals).alias("stake"),
        ((F.unix_micros(until) - F.unix_micros("at")) / F.lit(86_400e6)).alias("days"))
    earned = (held.groupBy("month", "wallet").agg(F.sum(F.greatest("stake", F.lit(0.0)) * F.col("days")).alias("stake_days"))
              .filter("stake_days > 0"))
    share = F.col("stake_days") / F.col("total")
    return (earned.join(earned.groupBy("month").agg(F.sum("stake_days").alias("total")), "month")
            .select("month", "wallet", "stake_days", share.alias("share"), (share * F.lit(float(budget))).alias("reward")))
