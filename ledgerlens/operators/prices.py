"""Token prices: daily means, gap-filled hourly feeds, pool swap feeds, gaps.

A token is ``(symbol, contract_address)``; the native asset has a NULL
contract address and is its own token.  Grouping and windows treat NULL
keys as equal, so no null-safe join is needed: gap filling reads the facts
with one window and spreads each over the buckets up to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import GRAIN_STEP, as_of_lookup, bucket, spine

TOKEN = ["symbol", "contract_address"]


def priced_minutes(minute_prices: DataFrame) -> DataFrame:
    """Distinct price rows with a non-NULL price."""
    return minute_prices.dropDuplicates().filter(F.col("price").isNotNull())


def daily_avg_price(minute_prices: DataFrame) -> DataFrame:
    """Mean USD price and number of prices per token and UTC day."""
    return priced_minutes(minute_prices).groupBy(*TOKEN, F.to_date("minute").alias("day")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n"))


def fill_gaps(facts: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str],
              end, grain: str) -> DataFrame:
    """Dense series per key from its first fact bucket to ``end`` with forward fill.

    ``facts`` has one row per (keys, time_col).  Adds ``filled`` = true for
    buckets without a fact.  A window per key over the facts alone finds the
    latest non-NULL values and the bucket where each fact's stretch ends; the
    stretches are laid out bucket by bucket after it, so dense rows are never
    shuffled or sorted.  A key's window holds one row per bucket with a fact.
    NULL keys (the native asset) group together.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(time_col)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before_next = F.lead(time_col).over(order) - F.expr(GRAIN_STEP[grain])
    stretches = facts.select(*keys, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in value_cols],
                             F.col(time_col).alias("_fact"), F.least(before_next, end).alias("_until"))
    out = spine(stretches, [*keys, *value_cols, "_fact", "_until"], "_fact", F.col("_until"), grain, out_col=time_col)
    return out.select(*keys, time_col, *value_cols, (F.col(time_col) > F.col("_fact")).alias("filled"))


def hourly_price_fill(minute_prices: DataFrame, as_of_hour: str) -> DataFrame:
    """Hourly mean USD price per token, carried forward over hours without prices."""
    hourly = priced_minutes(minute_prices).groupBy(*TOKEN, bucket("minute", "hour").alias("hour")).agg(
        F.avg("price").alias("price"))
    out = fill_gaps(hourly, TOKEN, "hour", ["price"], F.lit(as_of_hour).cast("timestamp"), "hour")
    return out.select(*TOKEN, "hour", "price", "filled")


def price_gap_report(minute_prices: DataFrame, threshold_minutes: int = 360) -> DataFrame:
    """Stretches between consecutive priced minutes of a token longer than the threshold.

    Consecutive pairs are found in two levels, so no window holds a token's
    whole minute history: pairs inside one UTC day (a window per token and
    day, at most 1440 rows), and pairs from a day's last priced minute to
    the first priced minute of the token's next priced day (a window over
    one summary row per token and day).
    """
    minutes = (priced_minutes(minute_prices).select(*TOKEN, "minute").dropDuplicates()
               .withColumn("_day", F.to_date("minute")))
    within = Window.partitionBy(*TOKEN, "_day").orderBy("minute")
    same_day = minutes.select(*TOKEN, F.col("minute").alias("gap_start"),
                              F.lead("minute").over(within).alias("gap_end"))
    days = minutes.groupBy(*TOKEN, "_day").agg(F.min("minute").alias("_first"), F.max("minute").alias("_last"))
    across = Window.partitionBy(*TOKEN).orderBy("_day")
    next_day = days.select(*TOKEN, F.col("_last").alias("gap_start"),
                           F.lead("_first").over(across).alias("gap_end"))
    gaps = same_day.unionByName(next_day).filter(F.col("gap_end").isNotNull())
    seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return (gaps.filter(seconds > threshold_minutes * 60)
            .select(*TOKEN, "gap_start", "gap_end", (seconds / 60).cast("bigint").alias("gap_minutes")))


def swap_ratios(pool_logs: DataFrame) -> DataFrame:
    """Distinct swaps with a non-zero amount0 and their price ratio |amount1|/|amount0|."""
    swaps = (pool_logs.filter(F.col("event_name") == "swap").dropDuplicates()
             .filter(F.col("amount0") != 0))
    return swaps.select(
        F.col("contract_address").alias("pool"), "evt_block_time",
        bucket("evt_block_time", "hour").alias("hour"),
        (F.abs(F.col("amount1").cast("double")) / F.abs(F.col("amount0").cast("double"))).alias("ratio"),
    )


def pool_price_feed_all_pools(pool_logs: DataFrame, as_of_hour: str) -> DataFrame:
    """Hourly mean swap ratio of every pool, carried forward over hours without swaps."""
    hourly = swap_ratios(pool_logs).groupBy("pool", "hour").agg(
        F.avg("ratio").alias("ratio_mean"), F.count(F.lit(1)).alias("swaps"))
    out = fill_gaps(hourly, ["pool"], "hour", ["ratio_mean", "swaps"], F.lit(as_of_hour).cast("timestamp"), "hour")
    # swaps is not carried forward, and swaps without a pool address are not counted.
    swaps = F.when(F.col("filled") | F.col("pool").isNull(), 0).otherwise(F.col("swaps")).cast("bigint")
    return out.select("pool", "hour", "ratio_mean", swaps.alias("swaps"), "filled")


def native_hourly_price(minute_prices: DataFrame, native_symbol: str = "NTV") -> DataFrame:
    """Mean non-NULL price of the native asset per hour."""
    return (priced_minutes(minute_prices.filter(F.col("symbol") == native_symbol))
            .groupBy(bucket("minute", "hour").alias("hour")).agg(F.avg("price").alias("native_usd")))


def pool_price_feed(pool_logs: DataFrame, minute_prices: DataFrame, pool: bytes, as_of_hour: str,
                    native_symbol: str = "NTV") -> DataFrame:
    """Hourly price of a pool's token0 in native units (swap ratio) and in USD.

    ``usd_price`` is the mean over the hour's swaps of ratio times the
    hour's native USD price.  Each column is carried forward separately
    over hours where it is NULL.
    """
    swaps = swap_ratios(pool_logs.filter(F.col("contract_address") == F.lit(pool)))
    native = native_hourly_price(minute_prices, native_symbol)
    priced = swaps.join(native, on="hour", how="left")
    hourly = priced.groupBy("pool", "hour").agg(
        F.avg("ratio").alias("native_price"),
        F.avg(F.col("ratio") * F.col("native_usd")).alias("usd_price"))
    out = fill_gaps(hourly, ["pool"], "hour", ["native_price", "usd_price"],
                    F.lit(as_of_hour).cast("timestamp"), "hour")
    return out.select("pool", "hour", "native_price", "usd_price")


def product_components(protocol_logs: DataFrame, product: bytes) -> DataFrame:
    """Distinct components a product has held: creation array plus later additions."""
    created = (protocol_logs.filter((F.col("event_name") == "SetTokenCreated")
                                    & (F.col("args.set_token") == F.lit(product)))
               .select(F.explode("args.components").alias("component_address")))
    added = (protocol_logs.filter((F.col("event_name") == "ComponentAdded")
                                  & (F.col("contract_address") == F.lit(product)))
             .select(F.col("args.component").alias("component_address")))
    return created.unionByName(added).filter(F.col("component_address").isNotNull()).dropDuplicates()


def component_prices(protocol_logs: DataFrame, minute_prices: DataFrame, product: bytes,
                     start: str | None = None, native_symbol: str = "NTV") -> DataFrame:
    """Daily USD and native-asset price of every component of a product."""
    rows = minute_prices
    if start is not None:
        rows = rows.filter(F.col("minute") >= F.lit(start).cast("timestamp"))
    comps = product_components(protocol_logs, product)
    # Select first, so that only the components' prices are de-duplicated.
    own = rows.join(comps, rows["contract_address"] == comps["component_address"], "left_semi")
    usd = (priced_minutes(own).withColumn("day", F.to_date("minute"))
           .groupBy(F.col("contract_address").alias("component_address"), "day")
           .agg(F.avg("price").alias("usd_price"), F.min("symbol").alias("symbol")))
    native = (priced_minutes(rows.filter(F.col("symbol") == native_symbol))
              .withColumn("day", F.to_date("minute")).groupBy("day")
              .agg(F.avg("price").alias("native_usd")))
    return usd.join(native, on="day", how="inner").select(
        "day", "component_address", "symbol", "usd_price",
        F.try_divide("usd_price", F.nullif("native_usd", F.lit(0.0))).alias("native_price"))


def token_decimals(minute_prices: DataFrame, products: DataFrame) -> DataFrame:
    """Decimals per contract address: the product's, else the most frequent priced value.

    Ties between equally frequent values go to the smallest.
    """
    counts = (minute_prices.filter(F.col("contract_address").isNotNull())
              .groupBy("contract_address", "decimals").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("contract_address").orderBy(F.col("_n").desc(), F.col("decimals").asc())
    priced = (counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
              .select("contract_address", F.col("decimals").alias("_priced")))
    prods = products.select(F.col("token_address").alias("contract_address"), F.col("decimals").alias("_product"))
    return (priced.join(prods, on="contract_address", how="full")
            .select("contract_address", F.coalesce("_product", "_priced").alias("decimals")))


def pool_fee_revenue_daily(pool_logs: DataFrame, pools: DataFrame, minute_prices: DataFrame) -> DataFrame:
    """Fees that swaps paid to each pool's liquidity providers per day, in both tokens and in USD.

    A token's price is its mean of the day, or that of the latest earlier day
    with one.  Fees of unknown pools and tiers are NULL; a side without fees
    needs no price.
    """
    swaps = pool_logs.filter(F.col("event_name") == "swap").dropDuplicates()
    paid = [F.sum(F.when(F.col(c) > 0, F.col(c).cast("double")).otherwise(0.0)).alias(f"_{c}") for c in ("amount0", "amount1")]
    daily = swaps.groupBy(F.col("contract_address").alias("pool"), F.to_date("evt_block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("swaps"), *paid)
    fees = daily.join(pools.withColumnRenamed("pool_address", "pool"), on="pool", how="left")
    means = (priced_minutes(minute_prices.filter(F.col("contract_address").isNotNull()))
             .groupBy(F.col("contract_address").alias("token"), F.to_date("minute").alias("day")).agg(F.avg("price").alias("price")))
    usd = F.lit(0.0)
    for k in (0, 1):
        fees = fees.withColumn(f"fee{k}", F.col(f"_amount{k}") * F.col("fee_tier") / 1e6
                               / F.pow(F.lit(10.0), F.col(f"token{k}_decimals")))
        wanted = fees.select(F.col(f"token{k}_address").alias("token"), "day").dropDuplicates()
        price = as_of_lookup(wanted, means, ["token"], "day", ["price"]).select(
            F.col("token").alias(f"token{k}_address"), "day", F.col("price").alias(f"_price{k}"))
        fees = fees.join(price, on=[f"token{k}_address", "day"], how="left")
        usd = usd + F.when(F.col(f"fee{k}") == 0, 0.0).otherwise(F.col(f"fee{k}") * F.col(f"_price{k}"))
    return fees.select("pool", "day", "swaps", "fee_tier", "fee0", "fee1", usd.alias("fee_usd"))
