"""How products and their holders have done: net asset value, return and risk, average-cost results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import as_of_lookup
from ledgerlens.functions.units import ZERO_ADDRESS
from ledgerlens.operators.positions import daily_price, distinct_positions
from ledgerlens.operators.prices import priced_minutes
from ledgerlens.operators.transfers import token_supply_daily, valued_transfers
from ledgerlens.session import materialise

RAW_UNIT = 10 ** 18


def _prices_on(days: DataFrame, minute_prices: DataFrame) -> DataFrame:
    """``days`` (``token``, ``day``) with the token's mean price of the day, or of the latest earlier day that has one."""
    tokens = days.select("token").distinct()
    means = (priced_minutes(minute_prices.join(tokens, F.col("contract_address") == F.col("token"), "left_semi"))
             .groupBy(F.col("contract_address").alias("token"), F.to_date("minute").alias("day")).agg(F.avg("price").alias("price")))
    return as_of_lookup(days.distinct(), means, ["token"], "day", ["price"])


def _components(positions: DataFrame) -> DataFrame:
    return distinct_positions(positions).select("set_address", "day", F.col("component_address").alias("token"), "real_units")


def nav_all_products_daily(positions: DataFrame, minute_prices: DataFrame, transfers: DataFrame, as_of: str,
                           native_symbol: str = "NTV") -> DataFrame:
    """Net asset value per unit, supply and assets under management of every product and day with positions.

    The value is the sum over all of a day's components, debt being negative,
    and NULL when one of them lacks units or a price.  A price is the token's
    mean of the day, or that of the latest earlier day with one.  Supply is
    mints minus burns up to that day, known to ``as_of``.
    """
    rows = _components(positions)
    price = _prices_on(rows.select("token", "day"), minute_prices)
    value = F.col("real_units") * F.col("price")
    per_day = rows.join(price, ["token", "day"], "left").groupBy("set_address", "day").agg(
        F.count(F.lit(1)).alias("components"),
        F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).alias("nav_usd"))
    native = as_of_lookup(rows.select("day").distinct(), daily_price(minute_prices, native_symbol), [], "day", ["price"])
    sets = rows.select("set_address").distinct()
    supply = token_supply_daily(transfers.join(sets, F.col("contract_address") == F.col("set_address"), "left_semi"), as_of)
    supply = supply.select(F.col("token").alias("set_address"), "day", F.col("supply").alias("_raw"), F.lit(True).alias("_known"))
    out = per_day.join(native, "day", "left").join(supply, ["set_address", "day"], "left")
    units = F.when(F.col("_known"), F.col("_raw").cast("double") / F.lit(float(RAW_UNIT))).otherwise(0.0)
    return out.select("set_address", "day", "components", "nav_usd",
                      F.try_divide("nav_usd", F.nullif("price", F.lit(0.0))).alias("nav_native"),
                      units.alias("supply"), (F.col("nav_usd") * units).alias("aum_usd"))


def nav_attribution_monthly(positions: DataFrame, minute_prices: DataFrame) -> DataFrame:
    """What each component added to a product's net asset value per unit in a month, by price and by changed holdings.

    The value moves in steps from one day with a complete value to the next.  In a step, the earlier units
    times the change of the price is the price effect, and the change of the units at
    the later price the units effect, so both add up to the change of the value.
    A step counts for the month in which it ends.
    """
    rows = _components(positions)
    value = F.col("real_units") * F.col("price")
    complete = (rows.join(_prices_on(rows.select("token", "day"), minute_prices), ["token", "day"], "left")
                .groupBy("set_address", "day").agg((F.count(value) == F.count(F.lit(1))).alias("complete")).filter("complete"))
    following = F.lead("day").over(Window.partitionBy("set_address").orderBy("day"))
    steps = materialise(complete.select("set_address", F.col("day").alias("start"), following.alias("end")).filter("end IS NOT NULL"))
    # A component's row counts in the step that starts on its day and in the one that ends there.
    sides = [rows.withColumnRenamed("day", side).join(steps, ["set_address", side]).select(
        "set_address", "token", "start", "end", *(F.col("real_units") if side == s else F.lit(0.0) for s in ("start", "end")))
        .toDF("set_address", "token", "start", "end", "units0", "units1") for side in ("start", "end")]
    moves = materialise(sides[0].union(sides[1]).groupBy("set_address", "token", "start", "end").agg(
        F.sum("units0").alias("units0"), F.sum("units1").alias("units1")))
    price = _prices_on(moves.select("token", F.col("start").alias("day")).union(moves.select("token", "end")), minute_prices)
    price = materialise(price)
    for k, side in enumerate(("start", "end")):
        moves = moves.join(price.toDF("token", side, f"price{k}"), ["token", side], "left")
    by_price = F.when(F.col("units0") == 0, 0.0).otherwise(F.col("units0") * (F.col("price1") - F.col("price0")))
    by_units = (F.col("units1") - F.col("units0")) * F.col("price1")
    return moves.groupBy("set_address", F.col("token").alias("component_address"), F.trunc("end", "month").alias("month")).agg(
        F.sum(by_price).alias("price_effect_usd"), F.sum(by_units).alias("units_effect_usd"))


def daily_closes(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Price at the last priced minute of each key and UTC day (mean of that minute); only prices above 0 count."""
    per_minute = prices.filter(F.col("price") > 0).groupBy(*keys, "minute").agg(F.avg("price").alias("price"))
    return per_minute.groupBy(*keys, F.to_date("minute").alias("day")).agg(F.max_by("price", "minute").alias("close"))


def product_risk_return(products: DataFrame, minute_prices: DataFrame, as_of: str, periods: Sequence[int] = (30, 90, 365),
                        native_symbol: str = "NTV") -> DataFrame:
    """Return, yearly volatility and deepest fall of every product over the last ``periods`` days.

    A period of n days compares the n + 1 daily closes up to ``as_of``; a day
    without prices keeps the close before it.  A product without a close at
    the start of a period has NULL measures for it.
    """
    end = F.lit(as_of).cast("date")
    until = minute_prices.filter(F.col("minute") < F.date_add(end, 1).cast("timestamp"))
    tokens = products.select("symbol", "token_address")
    own = until.join(tokens, F.col("contract_address") == F.col("token_address"), "left_semi").dropDuplicates()
    closes = daily_closes(own.withColumnRenamed("contract_address", "token_address"), ["token_address"])
    native = daily_closes(until.filter(F.col("symbol") == native_symbol).dropDuplicates(), [])

    days = F.explode(F.sequence(F.date_sub(end, max(periods)), end)).alias("day")
    filled = as_of_lookup(tokens.select("symbol", "token_address", days), closes, ["token_address"], "day", ["close"])
    native_days = products.sparkSession.range(1).select(days)
    native_filled = as_of_lookup(native_days, native, [], "day", ["close"])

    def by_period(frame: DataFrame) -> DataFrame:
        spread = frame.withColumn("period_days", F.explode(F.array(*[F.lit(n) for n in periods])))
        return spread.filter(F.datediff(end, "day") <= F.col("period_days"))

    def total_return():
        first = F.min_by("close", "day")
        return F.when(first.isNotNull(), F.max_by("close", "day") / first - 1)

    order = Window.partitionBy("symbol", "period_days").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = by_period(filled).select(
        "symbol", "period_days", "day", "close", (F.ln("close") - F.ln(F.lag("close").over(order))).alias("_change"),
        (1 - F.col("close") / F.max("close").over(so_far)).alias("_fall"))
    complete = F.min_by("close", "day").isNotNull()
    measures = steps.groupBy("symbol", "period_days").agg(
        total_return().alias("total_return"),
        F.when(complete, F.stddev_samp("_change") * F.sqrt(F.lit(365.0))).alias("volatility"),
        F.when(complete, F.max("_fall")).alias("max_drawdown"))
    base = by_period(native_filled).groupBy("period_days").agg(total_return().alias("native_return"))
    return measures.join(base, "period_days", "left").select(
        "symbol", "period_days", "total_return", "native_return", "volatility", "max_drawdown")


def average_cost_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply transfers, sorted by holder and time, to the wallets of one holder after the other.

    Only the wallets of the current holder are in memory.
    """
    holder, wallets, priced = None, {}, True

    def results():
        for wallet, (raw, cost, realised) in wallets.items():
            yield wallet, raw / RAW_UNIT, cost if priced and raw else None, realised if priced else None

    def frame(rows):
        return pd.DataFrame(rows, columns=["wallet", "units", "average_cost", "realised_usd"]).astype(
            {"units": "float64", "average_cost": "float64", "realised_usd": "float64"})

    def receive(wallet, raw, price):
        state = wallets.setdefault(wallet, [0, 0.0, 0.0])
        if raw:
            state[1] = (state[0] * state[1] + raw * price) / (state[0] + raw)
            state[0] += raw

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.holder != holder:
                done.extend(results())
                holder, wallets, priced = row.holder, {}, True
            raw = int(row.value)
            price = row.usd_price
            if pd.isna(price):
                priced, price = False, 0.0
            if row.sends:
                state = wallets.setdefault(row.from_address, [0, 0.0, 0.0])
                held, cost = min(raw, state[0]), state[1]
                state[0] -= held
                if row.receives:
                    receive(row.to_address, held, cost)
                    receive(row.to_address, raw - held, price)
                else:
                    state[2] += held / RAW_UNIT * (price - cost)
            else:
                receive(row.to_address, raw, price)
        yield frame(done)
    yield frame(list(results()))


def holder_pnl_average_cost(transfers: DataFrame, owners: DataFrame, feed: DataFrame, product: bytes, as_of: str) -> DataFrame:
    """Units, average cost, realised and unrealised result of every wallet that moved the product up to ``as_of``.

    Units received raise the average cost towards the price of their hour
    (``feed``), units sent realise price minus average cost.  Between wallets
    of one owner nothing is realised and the cost moves along.  Units that a
    wallet sends beyond its holding realise nothing.  A transfer without a
    price makes the money columns of its wallets, and of all wallets of their
    owners, NULL.

    Each step depends on the one before, also across an owner's wallets, so
    an owner's transfers are read in order by one task, as a stream.
    """
    end = F.lit(as_of).cast("timestamp")
    moves = valued_transfers(transfers.filter((F.col("contract_address") == F.lit(product)) & (F.col("evt_block_time") <= end)))
    moves = moves.filter((F.col("value") != 0) & (F.col("from_address") != F.col("to_address")))
    prices = feed.select("hour", "usd_price")
    moves = moves.withColumn("hour", F.date_trunc("hour", "evt_block_time")).join(prices, "hour", "left")
    for side in ("from", "to"):
        wallet = F.col(f"{side}_address")
        known = owners.select(F.col("wallet_address").alias(f"{side}_address"), F.col("owner_id").alias("_owner"))
        name = F.coalesce(F.concat(F.lit("owner "), F.col("_owner").cast("string")), F.hex(wallet))
        moves = (moves.join(known, f"{side}_address", "left")
                 .withColumn(f"_{side}", F.when(wallet != F.lit(ZERO_ADDRESS), name)).drop("_owner"))
    steps = moves.withColumn("holder", F.explode(F.array_distinct(F.array_compact(F.array("_from", "_to")))))
    steps = (steps.repartition("holder")
             .sortWithinPartitions("holder", "evt_block_time", "evt_tx_hash", "evt_index", "from_address", "to_address", "value")
             .select("holder", "from_address", "to_address", "value", "usd_price",
                     F.coalesce(F.col("_from") == F.col("holder"), F.lit(False)).alias("sends"),
                     F.coalesce(F.col("_to") == F.col("holder"), F.lit(False)).alias("receives")))
    wallets = steps.mapInPandas(average_cost_steps, "wallet binary, units double, average_cost double, realised_usd double")
    last_price = prices.filter(F.col("hour") == F.date_trunc("hour", end)).agg(F.max("usd_price")).scalar()
    unrealised = (F.when(F.col("realised_usd").isNull(), F.lit(None)).when(F.col("units") == 0, 0.0)
                  .otherwise(F.col("units") * (last_price - F.col("average_cost"))))
    return wallets.select("*", unrealised.alias("unrealised_usd"))


def beside_days(days: DataFrame, *sources: DataFrame) -> DataFrame:
    """``days`` with the columns of daily ``sources``; a source without a row for a day gives NULL."""
    return reduce(lambda left, right: left.join(right, "day", "left"), sources, days)
