"""Market jobs: prices, price feeds, pools, DEX trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.lookups import labelled_address, product_address
from ledgerlens.operators import dex, liquidity, prices
from ledgerlens.plans import defaults as D
from ledgerlens.sources import Tables


def pool_price_feed_view(tables: Tables, pool_name: str = D.POOL_NAME, as_of_hour: str = D.AS_OF_HOUR) -> DataFrame:
    pool = labelled_address(tables.address_labels, pool_name)
    feed = prices.pool_price_feed(tables.pool_logs, tables.minute_prices, pool, as_of_hour, D.NATIVE)
    feed.createOrReplaceTempView("pool_price_feed")
    return feed


def daily_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily USD price per token."""
    return prices.daily_avg_price(Tables(spark, root).minute_prices)


def hourly_price_fill(spark: SparkSession, root: str, as_of_hour: str = D.AS_OF_HOUR) -> DataFrame:
    """Gap-filled hourly USD price per token."""
    return prices.hourly_price_fill(Tables(spark, root).minute_prices, as_of_hour)


def price_gap_report(spark: SparkSession, root: str, threshold_minutes: int = 360) -> DataFrame:
    """Stretches without a usable price longer than the threshold."""
    return prices.price_gap_report(Tables(spark, root).minute_prices, threshold_minutes)


def pool_price_feed(spark: SparkSession, root: str, pool_name: str = D.POOL_NAME,
                    as_of_hour: str = D.AS_OF_HOUR) -> DataFrame:
    """Gap-filled hourly native and USD price of the product from its pool, published as ``pool_price_feed``."""
    return pool_price_feed_view(Tables(spark, root), pool_name, as_of_hour)


def pool_price_feed_all_pools(spark: SparkSession, root: str, as_of_hour: str = D.AS_OF_HOUR) -> DataFrame:
    """Gap-filled hourly swap ratio of every pool."""
    return prices.pool_price_feed_all_pools(Tables(spark, root).pool_logs, as_of_hour)


def component_prices(spark: SparkSession, root: str, symbol: str = D.PRODUCT, start: str | None = None) -> DataFrame:
    """Daily USD and native price of every component the product has held."""
    t = Tables(spark, root)
    return prices.component_prices(t.protocol_logs, t.minute_prices, product_address(t.products, symbol), start,
                                   D.NATIVE)


def trade_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per exchange trade with the project name normalised."""
    return dex.trade_dedup(Tables(spark, root).dex_trades)


def dex_trade_volume(spark: SparkSession, root: str, symbol: str = D.PRODUCT) -> DataFrame:
    """Daily USD trading volume of the product across exchanges."""
    t = Tables(spark, root)
    return dex.dex_trade_volume(t.dex_trades, t.minute_prices, product_address(t.products, symbol))


def dex_volume_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Daily priced USD volume per exchange project and version."""
    t = Tables(spark, root)
    return dex.dex_volume_by_project(t.dex_trades, t.minute_prices)


def pool_swap_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily swap count and raw amounts per pool."""
    return liquidity.pool_swap_volume_daily(Tables(spark, root).pool_logs)


def pool_reserves_daily(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Running raw reserves of every pool at each day's end."""
    return liquidity.pool_reserves_daily(Tables(spark, root).pool_logs, as_of)


def lp_activity_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity added and removed per pool and provider."""
    t = Tables(spark, root)
    return liquidity.lp_activity_by_provider(t.pool_logs, t.chain_txs)


def lp_position_returns(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Every liquidity provider's position against having kept the tokens."""
    t = Tables(spark, root)
    return liquidity.lp_position_returns(t.pool_logs, t.chain_txs, t.pools, t.minute_prices, as_of)


def pool_fee_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily fee revenue of every pool's liquidity providers."""
    t = Tables(spark, root)
    return prices.pool_fee_revenue_daily(t.pool_logs, t.pools, t.minute_prices)


def sandwich_trades(spark: SparkSession, root: str) -> DataFrame:
    """Swaps of a trader just before and just after others' swaps, in every pool."""
    t = Tables(spark, root)
    return dex.sandwich_trades(t.pool_logs, t.chain_txs)
