"""Product positions: component ratios, TVL and component value weights.

``set_positions`` holds daily component units per product unit; rows equal
in (day, set_address, component_address) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.prices import priced_minutes

POSITION_KEY = ["day", "set_address", "component_address"]


def distinct_positions(positions: DataFrame) -> DataFrame:
    return positions.dropDuplicates(POSITION_KEY).withColumn("day", F.to_date("day"))


def position_ratio(positions: DataFrame, product: bytes, num_symbol: str, other_symbol: str) -> DataFrame:
    """Two component positions of a product per day and num / (num + other).

    Only days with a numerator row; a missing other component counts 0.
    """
    rows = distinct_positions(positions.filter(F.col("set_address") == F.lit(product)))
    is_num = F.col("component_symbol") == num_symbol
    is_other = F.col("component_symbol") == other_symbol
    daily = rows.groupBy("day").agg(
        F.max(is_num.cast("int")).alias("_has_num"), F.max(F.when(is_num, F.col("real_units"))).alias("num_units"),
        F.max(is_other.cast("int")).alias("_has_other"),
        F.max(F.when(is_other, F.col("real_units"))).alias("_other"))
    out = daily.filter(F.col("_has_num") == 1).withColumn(
        "other_units", F.when(F.col("_has_other") == 1, F.col("_other")).otherwise(F.lit(0.0)))
    total = F.col("num_units") + F.col("other_units")
    return out.select("day", "num_units", "other_units",
                      F.when(total != 0, F.col("num_units") / total).alias("ratio"))


def daily_price(minute_prices: DataFrame, symbol: str) -> DataFrame:
    """Mean non-NULL price of ``symbol`` per UTC day."""
    return (priced_minutes(minute_prices.filter(F.col("symbol") == symbol))
            .groupBy(F.to_date("minute").alias("day")).agg(F.avg("price").alias("price")))


def daily_tvl(positions: DataFrame, daily_supply: DataFrame, minute_prices: DataFrame, product: bytes,
              symbol: str, base_symbol: str, start: str | None = None) -> DataFrame:
    """supply x summed component units x daily base-asset price, per day.

    Every component is valued at the base-asset price; days missing any of
    the three inputs give no row.
    """
    units = (distinct_positions(positions.filter(F.col("set_address") == F.lit(product)))
             .filter(F.col("real_units").isNotNull())
             .groupBy("day").agg(F.sum("real_units").alias("units")))
    supply = daily_supply.filter(F.col("symbol") == symbol).select("day", "supply")
    out = supply.join(units, on="day", how="inner").join(daily_price(minute_prices, base_symbol), on="day",
                                                          how="inner")
    if start is not None:
        out = out.filter(F.col("day") >= F.lit(start).cast("date"))
    return out.select("day", "supply", "units", "price",
                      (F.col("supply") * F.col("units") * F.col("price")).alias("tvl_usd"))


def component_weights_daily(positions: DataFrame, minute_prices: DataFrame) -> DataFrame:
    """Daily value and value weight of every component in every product."""
    rows = distinct_positions(positions).filter(F.col("real_units").isNotNull())
    prices = (priced_minutes(minute_prices).filter(F.col("contract_address").isNotNull())
              .groupBy(F.col("contract_address").alias("component_address"), F.to_date("minute").alias("day"))
              .agg(F.avg("price").alias("price")))
    valued = rows.join(prices, on=["component_address", "day"], how="left").withColumn(
        "value", F.col("real_units") * F.col("price"))
    w = Window.partitionBy("day", "set_address")
    total = F.sum("value").over(w)
    return valued.select(
        "day", "set_address", "component_address", "component_symbol", "real_units", "price", "value",
        F.when(F.col("price").isNotNull() & (total != 0), F.col("value") / total).alias("weight"))
