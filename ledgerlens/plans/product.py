"""Product jobs: positions, TVL, NAV/AUM, premium, revenue, yield, liquidity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.lookups import labelled_address, priced_token_address, product_address
from ledgerlens.operators import balances, dex, liquidity, nav, performance, positions, rates
from ledgerlens.plans import defaults as D
from ledgerlens.plans.issuance import issuance_daily_view, issuance_events_view
from ledgerlens.plans.market import pool_price_feed_view
from ledgerlens.plans.storage import job_table_path
from ledgerlens.plans.tables import write_by_day
from ledgerlens.session import materialise
from ledgerlens.sources import Tables


def position_ratio(spark: SparkSession, root: str, symbol: str = D.PRODUCT, num_symbol: str = D.COLLATERAL,
                   other_symbol: str = D.DEBT) -> DataFrame:
    """Two component positions of the product side by side per day and the first one's share."""
    t = Tables(spark, root)
    return positions.position_ratio(t.set_positions, product_address(t.products, symbol), num_symbol, other_symbol)


def daily_tvl(spark: SparkSession, root: str, symbol: str = D.PRODUCT, base_symbol: str = D.NATIVE,
              start: str | None = None) -> DataFrame:
    """Daily total value locked in the product."""
    t = Tables(spark, root)
    return positions.daily_tvl(t.set_positions, issuance_daily_view(t), t.minute_prices,
                               product_address(t.products, symbol), symbol, base_symbol, start)


def component_weights_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily value weight of every component in every product."""
    t = Tables(spark, root)
    return positions.component_weights_daily(t.set_positions, t.minute_prices)


def nav_frame(t: Tables, symbol: str = D.PRODUCT, as_of_minute: str = D.AS_OF_MINUTE,
              grain: str = "minute", close: bool = False) -> DataFrame:
    return nav.nav_aum(
        t.token_transfers, issuance_events_view(t), t.minute_prices, product_address(t.products, symbol), symbol,
        priced_token_address(t.minute_prices, D.COLLATERAL), priced_token_address(t.minute_prices, D.DEBT),
        as_of_minute, D.NATIVE, grain=grain, close=close)


def nav_minute(t: Tables, symbol: str = D.PRODUCT, as_of_minute: str = D.AS_OF_MINUTE) -> DataFrame:
    return nav_frame(t, symbol, as_of_minute, "minute")


def nav_aum_minute(spark: SparkSession, root: str, as_of_minute: str = D.AS_OF_MINUTE) -> DataFrame:
    """Per-minute collateral, debt, supply, AUM and NAV of the product."""
    return nav_minute(Tables(spark, root), as_of_minute=as_of_minute)


def nav_aum_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing NAV, AUM and supply of the product."""
    # Each day's state at its last minute, computed at day grain.
    return nav_frame(Tables(spark, root), grain="day", close=True)


def market_premium(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Premium of the pool price over NAV at each hour start."""
    t = Tables(spark, root)
    # The premium is read at hour starts only, so NAV is computed at hour grain.
    return nav.market_premium(nav_frame(t, grain="hour"), pool_price_feed_view(t), since)


def market_premium_30d(spark: SparkSession, root: str, as_of: str = D.AS_OF_MINUTE) -> DataFrame:
    """Hourly market premium over the thirty days before ``as_of``."""
    t = Tables(spark, root)
    since = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=30)).isoformat(sep=" ")
    return nav.market_premium(nav_frame(t, as_of_minute=as_of, grain="hour"), pool_price_feed_view(t), since, as_of)


def streaming_fee_revenue(spark: SparkSession, root: str, symbol: str = D.PRODUCT, fee: float = D.STREAMING_FEE,
                          as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Daily streaming-fee revenue of the product."""
    t = Tables(spark, root)
    return nav.streaming_fee_revenue(t.token_transfers, pool_price_feed_view(t), product_address(t.products, symbol),
                                     as_of, fee)


def mint_redeem_volume_usd(spark: SparkSession, root: str, symbol: str = D.PRODUCT) -> DataFrame:
    """Daily USD value of the product's issuance with moving averages, published as a table."""
    t = Tables(spark, root)
    target = job_table_path(spark, root, f"mint_redeem_volume_usd/{symbol}")
    nav.mint_redeem_volume_usd(issuance_daily_view(t), pool_price_feed_view(t), symbol).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def median_borrow_rate_daily(spark: SparkSession, root: str, reserve_symbol: str = D.BORROWED,
                             rate_mode: str = "2", start: str | None = None) -> DataFrame:
    """Daily exact median borrow rate of one reserve and rate mode."""
    t = Tables(spark, root)
    return rates.median_borrow_rate_daily(t.protocol_logs, priced_token_address(t.minute_prices, reserve_symbol),
                                          rate_mode, start)


def median_borrow_rate_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily approximate median borrow rate per reserve and rate mode."""
    return rates.median_borrow_rate_approx(Tables(spark, root).protocol_logs)


def staking_share_apy(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Annualised staking yield from consecutive oracle reports."""
    return rates.staking_share_apy(Tables(spark, root).protocol_logs, start)


def as_of_fill_frame(t: Tables, start: str = D.DATA_START, as_of: str = D.AS_OF_DATE) -> DataFrame:
    days = rates.day_spine(start, as_of, t.protocol_logs)
    apy = rates.staking_share_apy(t.protocol_logs)
    medians = rates.median_borrow_rate_daily(t.protocol_logs, priced_token_address(t.minute_prices, D.BORROWED))
    return rates.as_of_fill(days, apy, medians)


def as_of_fill(spark: SparkSession, root: str, start: str = D.DATA_START, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Latest staking yield and median borrow rate on or before each day."""
    return as_of_fill_frame(Tables(spark, root), start, as_of)


def leverage_frame(t: Tables, symbol: str = D.PRODUCT) -> DataFrame:
    return balances.leverage_ratio_daily(
        t.balances_daily, product_address(t.products, symbol), priced_token_address(t.minute_prices, D.COLLATERAL),
        priced_token_address(t.minute_prices, D.DEBT))


def leverage_ratio_daily(spark: SparkSession, root: str, symbol: str = D.PRODUCT) -> DataFrame:
    """Daily leverage of the product contract."""
    return leverage_frame(Tables(spark, root), symbol)


def leveraged_staking_yield(spark: SparkSession, root: str) -> DataFrame:
    """Daily yield of the leveraged staking product, raw and in percent."""
    t = Tables(spark, root)
    return rates.leveraged_staking_yield(leverage_frame(t), as_of_fill_frame(t))


def incentivised_frame(t: Tables, symbol: str = D.PRODUCT, as_of: str = D.AS_OF_DATE) -> DataFrame:
    labels = t.address_labels
    return liquidity.incentivised_liquidity(
        t.token_transfers, t.balances_daily, labelled_address(labels, D.LP_TOKEN_NAME),
        labelled_address(labels, D.STAKING_NAME), labelled_address(labels, D.POOL_NAME),
        product_address(t.products, symbol), as_of)


def incentivised_liquidity(spark: SparkSession, root: str, symbol: str = D.PRODUCT,
                           as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Daily split of the product held in its pool into staked and other liquidity."""
    return incentivised_frame(Tables(spark, root), symbol, as_of)


def lp_staking_positions(spark: SparkSession, root: str, as_of: str = D.AS_OF_TIME) -> DataFrame:
    """Current staked LP tokens per wallet."""
    t = Tables(spark, root)
    return liquidity.lp_staking_positions(t.token_transfers, labelled_address(t.address_labels, D.LP_TOKEN_NAME),
                                          labelled_address(t.address_labels, D.STAKING_NAME), as_of)


def nav_all_products_daily(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Daily NAV and AUM of every product from its list of components."""
    t = Tables(spark, root)
    return performance.nav_all_products_daily(t.set_positions, t.minute_prices, t.token_transfers, as_of, D.NATIVE)


def nav_attribution_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Why every product's net asset value moved: price and units effect of each component per month."""
    t = Tables(spark, root)
    return performance.nav_attribution_monthly(t.set_positions, t.minute_prices)


def liquidity_rewards_payout(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE, budget: float = D.REWARD_BUDGET) -> DataFrame:
    """Monthly payout to the stakers of the pool's LP token, published by month.

    A rerun replaces the months' payouts.  Each month also gets a row without a wallet, so
    that a month in which nobody is paid any more is replaced too.
    """
    t = Tables(spark, root)
    target = job_table_path(spark, root, "liquidity_rewards_payout")
    paid = liquidity.liquidity_rewards(t.token_transfers, labelled_address(t.address_labels, D.LP_TOKEN_NAME),
                                       labelled_address(t.address_labels, D.STAKING_NAME), as_of, budget)
    months = spark.range(1).select(F.explode(F.expr(
        f"sequence(trunc(DATE'{D.DATA_START}', 'month'), trunc(DATE'{as_of}', 'month'), INTERVAL 1 MONTH)")).alias("month"))
    write_by_day(paid.unionByName(months, allowMissingColumns=True), target, "overwrite", "month")
    return spark.read.schema(paid.schema).parquet(target).filter("wallet IS NOT NULL").select(*paid.columns)


def product_risk_return(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Return, volatility and deepest fall of every product over 30, 90 and 365 days."""
    t = Tables(spark, root)
    return performance.product_risk_return(t.products, t.minute_prices, as_of, native_symbol=D.NATIVE)


def product_dashboard_daily(spark: SparkSession, root: str) -> DataFrame:
    """Supply, value, premium, holders, flows, volume, revenue, yield and liquidity of the product per day.

    The days are those with a closing NAV.  The result replaces the published
    table of the last run.
    """
    t = Tables(spark, root)
    product = product_address(t.products, D.PRODUCT)
    feed = materialise(pool_price_feed_view(t))
    premium = nav.market_premium(nav_frame(t, grain="hour"), feed).filter(F.hour("hour") == 23)
    issued = nav.mint_redeem_volume_usd(issuance_daily_view(t), feed, D.PRODUCT)
    revenue = nav.streaming_fee_revenue(t.token_transfers, feed, product, D.AS_OF_DATE, D.STREAMING_FEE)
    yields = rates.leveraged_staking_yield(leverage_frame(t), as_of_fill_frame(t))
    board = performance.beside_days(
        nav_frame(t, grain="day", close=True).select("day", "supply", "aum_usd", "nav_usd"),
        premium.select(F.to_date("hour").alias("day"), "market_price_usd", "premium"),
        balances.daily_holders(t.balances_daily, product).select("day", "holders"),
        issued.select("day", "issued_usd", "redeemed_usd"),
        dex.dex_trade_volume(t.dex_trades, t.minute_prices, product).select("day", "volume_usd"),
        revenue.select("day", F.col("revenue").alias("revenue_usd")),
        yields.select("day", "leverage", "product_yield"),
        incentivised_frame(t).select("day", F.col("incentivised").alias("incentivised_units"), F.col("other").alias("other_units")))
    target = job_table_path(spark, root, f"product_dashboard_daily/{D.PRODUCT}")
    board.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
