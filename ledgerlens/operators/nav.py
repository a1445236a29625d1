"""Net asset value, assets under management, market premium and fee revenue.

The minute-grain series (one row per minute over the product's life) use
the two-level running total and forward fill of
:mod:`ledgerlens.functions.timeseries`: windows run inside one UTC day and
a small per-day carry joins the days, so no window gathers the whole
series into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import (
    bucket,
    ceil_bucket,
    moving_average,
    running_total,
    spine,
    spine_state,
)
from ledgerlens.functions.units import ZERO_ADDRESS, scale
from ledgerlens.operators.transfers import valued_transfers

NAV_COLUMNS = ["collateral_units", "debt_units", "supply", "aum_usd", "aum_native", "nav_usd", "nav_native"]


def _ratio(num, den):
    return F.when(den != 0, num / den)


def nav_aum(transfers: DataFrame, events: DataFrame, minute_prices: DataFrame, product: bytes,
            symbol: str, collateral: bytes, debt: bytes, as_of_minute: str,
            native_symbol: str = "NTV", decimals: int = 18, grain: str = "minute",
            close: bool = False) -> DataFrame:
    """Collateral, debt, supply, AUM and NAV per unit of one product per time bucket.

    Every ``grain`` bucket (``minute``, ``hour`` or ``day``) from the first
    contract flow to ``as_of_minute`` gets the state at its start minute,
    or with ``close=True`` at its last minute (the as-of minute for the
    last bucket): all flows and issuance up to and including that minute,
    and the latest non-NULL minute mean price at or before it.  So
    ``grain="hour"`` is the minute series read at hour starts and
    ``grain="day", close=True`` the minute series read at each day's last
    minute, each computed on far fewer rows than the minute series.
    Contract flows of the collateral and debt tokens are signed (+ into
    the product contract, - out of it); flows equal in (minute, token,
    direction, value) count once.  The time column is named after the
    grain (a date for ``day``).
    """
    end = F.lit(as_of_minute).cast("timestamp")
    # Rows of minutes up to and including the as-of minute (a raw-column bound the scan can use).
    before_end = F.col("evt_block_time") < F.date_trunc("minute", end) + F.expr("INTERVAL 1 MINUTE")
    p = F.lit(product)

    def at(minute_col):
        # Bucket whose reported state includes this minute.
        return bucket(minute_col, grain) if close else ceil_bucket(minute_col, grain)

    moves = valued_transfers(transfers.filter(
        F.col("contract_address").isin(F.lit(collateral), F.lit(debt)) & before_end
        & ((F.col("to_address") == p) | (F.col("from_address") == p))))
    legs = moves.select(
        F.date_trunc("minute", "evt_block_time").alias("_min"), "contract_address", "value",
        F.explode(F.array(
            F.when(F.col("to_address") == p, F.lit("in")), F.when(F.col("from_address") == p, F.lit("out"))
        )).alias("direction")).filter(F.col("direction").isNotNull()).dropDuplicates()
    signed = F.when(F.col("direction") == "in", 1.0).otherwise(-1.0) * scale("value", decimals)
    flows = legs.groupBy(at(F.col("_min")).alias("_b")).agg(
        F.sum(F.when(F.col("contract_address") == F.lit(collateral), signed).otherwise(0.0)).alias("_dc"),
        F.sum(F.when(F.col("contract_address") == F.lit(debt), signed).otherwise(0.0)).alias("_dd"))
    issued = events.filter((F.col("symbol") == symbol) & before_end)
    issuance = issued.groupBy(at(F.date_trunc("minute", "evt_block_time")).alias("_b")).agg(
        F.sum(F.when(F.col("evt_type") == "Issue", F.col("amount")).otherwise(-F.col("amount"))).alias("_ds"))
    prices = (minute_prices.dropDuplicates().filter(F.col("price").isNotNull() & (F.col("minute") <= end))
              .filter(F.col("contract_address").isin(F.lit(collateral), F.lit(debt))
                      | ((F.col("symbol") == native_symbol) & F.col("contract_address").isNull()))
              .groupBy(F.col("minute").alias("_t")).agg(
                  F.avg(F.when(F.col("contract_address") == F.lit(collateral), F.col("price"))).alias("_pc"),
                  F.avg(F.when(F.col("contract_address") == F.lit(debt), F.col("price"))).alias("_pd"),
                  F.avg(F.when(F.col("contract_address").isNull(), F.col("price"))).alias("_pn"))
              .withColumn("_b", at(F.col("_t"))))
    start = flows.groupBy().agg(F.min("_b").alias("_first")).withColumn("_k", F.lit(1))
    grid = spine(start, ["_k"], "_first", end, grain, out_col="_b").select(
        "_k", F.col("_b").cast("timestamp").alias("_b"))
    facts = (flows.unionByName(issuance, allowMissingColumns=True).unionByName(prices, allowMissingColumns=True)
             .withColumn("_k", F.lit(1)))
    # Prices of one bucket are ordered by their minute, so the latest priced minute wins.
    state = spine_state(grid, facts, ["_k"], "_b", ["_dc", "_dd", "_ds"],
                        ["collateral_units", "debt_units", "supply"], ["_pc", "_pd", "_pn"], tie_col="_t")
    out = state
    aum_usd = F.col("collateral_units") * F.col("_pc") - F.col("debt_units") * F.col("_pd")
    out = out.withColumn("aum_usd", aum_usd).withColumn("aum_native", _ratio(F.col("aum_usd"), F.col("_pn")))
    when = F.col("_b").cast("date") if grain == "day" else F.col("_b")
    return out.select(when.alias(grain), "collateral_units", "debt_units", "supply", "aum_usd", "aum_native",
                      _ratio(F.col("aum_usd"), F.col("supply")).alias("nav_usd"),
                      _ratio(F.col("aum_native"), F.col("supply")).alias("nav_native"))


def market_premium(nav: DataFrame, feed: DataFrame, since: str | None = None,
                   until: str | None = None) -> DataFrame:
    """Premium of the pool's USD price over NAV at each hour start present in both.

    ``nav`` is the output of :func:`nav_aum` at ``hour`` grain (or at
    ``minute`` grain, whose hour-start rows are used).
    """
    nav = nav.select(F.col("hour" if "hour" in nav.columns else "minute").alias("hour"), "nav_usd")
    price = feed.select("hour", F.col("usd_price").alias("market_price_usd"))
    if since is not None:
        nav = nav.filter(F.col("hour") >= F.lit(since).cast("timestamp"))
    if until is not None:
        nav = nav.filter(F.col("hour") <= F.lit(until).cast("timestamp"))
    joined = nav.join(price, on="hour", how="inner")
    return joined.select("hour", "nav_usd", "market_price_usd",
                         _ratio(F.col("market_price_usd") - F.col("nav_usd"), F.col("nav_usd")).alias("premium"))


def streaming_fee_revenue(transfers: DataFrame, feed: DataFrame, product: bytes, as_of: str,
                          fee: float = 0.0195, days_in_year: int = 365, start: str | None = None,
                          ma_rows: int = 8, decimals: int = 18) -> DataFrame:
    """Daily streaming-fee revenue: units outstanding x midnight price x fee / days_in_year.

    Units outstanding are the running sum of mints minus burns of the
    product token; days run from ``start`` (default: first mint day).
    """
    zero = F.lit(ZERO_ADDRESS)
    end = F.lit(as_of).cast("date")
    rows = valued_transfers(transfers.filter((F.col("contract_address") == F.lit(product))
                                             & ((F.col("from_address") == zero) | (F.col("to_address") == zero))))
    units = scale("value", decimals)
    daily = rows.groupBy(F.to_date("evt_block_time").alias("day")).agg(
        F.sum(F.when(F.col("from_address") == zero, units).otherwise(0.0)
              - F.when(F.col("to_address") == zero, units).otherwise(0.0)).alias("_net"),
        F.max((F.col("from_address") == zero).cast("int")).alias("_mint"))
    if start is None:
        first = daily.filter(F.col("_mint") == 1).groupBy().agg(F.min("day").alias("_first"))
    else:
        first = daily.sparkSession.range(1).select(F.lit(start).cast("date").alias("_first"))
    grid = spine(first.withColumn("_k", F.lit(1)), ["_k"], "_first", end, "day", out_col="day") \
        .withColumn("_grid", F.lit(1)).drop("_k")
    dense = (grid.unionByName(daily.filter(F.col("day") <= end).drop("_mint"), allowMissingColumns=True)
             .groupBy("day").agg(F.coalesce(F.sum("_net"), F.lit(0.0)).alias("net_units"),
                                 F.max("_grid").alias("_grid"))
             .withColumn("_k", F.lit(1)))
    run = running_total(dense, ["_k"], "day", ["net_units"], ["units"]).filter(F.col("_grid") == 1)
    midnight = feed.select(F.to_date("hour").alias("day"), F.col("usd_price").alias("price"),
                           F.col("hour")).filter(F.col("hour") == F.date_trunc("day", "hour")).drop("hour")
    out = run.join(midnight, on="day", how="left")
    out = out.withColumn("aum", F.col("units") * F.col("price")) \
        .withColumn("revenue", F.col("aum") * F.lit(fee) / F.lit(float(days_in_year)))
    return out.select("day", "net_units", "units", "price", "aum", "revenue",
                      moving_average("revenue", ["_k"], "day", ma_rows).alias("revenue_ma"))


def mint_redeem_volume_usd(daily: DataFrame, feed: DataFrame, symbol: str, ma_rows: int = 8) -> DataFrame:
    """Daily USD value of issued, redeemed, net and gross units, with moving averages.

    The day's price is the mean of the feed's non-NULL hourly USD prices;
    days without a price are dropped before the moving averages.
    """
    price = (feed.filter(F.col("usd_price").isNotNull()).groupBy(F.to_date("hour").alias("day"))
             .agg(F.avg("usd_price").alias("price_usd")))
    rows = daily.filter(F.col("symbol") == symbol).join(price, on="day", how="inner")
    cols = {"issued_usd": "issued_amount", "redeemed_usd": "redeemed_amount", "net_usd": "net_amount",
            "gross_usd": "gross_amount"}
    out = rows.select("day", "symbol", "price_usd",
                      *[(F.col(src) * F.col("price_usd")).alias(dst) for dst, src in cols.items()])
    return out.select("*", *[moving_average(c, ["symbol"], "day", ma_rows).alias(f"{c}_ma") for c in cols])
