"""Product issuance: normalised mint/redeem events and daily supply.

Issuance modules emit issue and redeem logs; exchange routers may issue or
redeem on a user's behalf in the same transaction.  These operators turn
the raw logs into one event view and a gap-filled daily supply series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import bucket, running_total, spine
from ledgerlens.functions.units import scale

# Issuance model each issuance module serves: basic issues Standard
# products, the debt modules issue Debt products.
MODULE_ISSUANCE_MODEL = {"basic": "Standard", "debt": "Debt", "debt_v2": "Debt"}

EVENT_COLUMNS = ["evt_block_time", "evt_tx_hash", "evt_index", "module", "token_address", "symbol",
                 "contract_use_type", "evt_type", "wallet_address", "amount"]


def _module_model():
    expr = None
    for module, model in MODULE_ISSUANCE_MODEL.items():
        cond = F.col("module") == module
        expr = F.when(cond, model) if expr is None else expr.when(cond, model)
    return expr


def issuance_events(issuance_logs: DataFrame, products: DataFrame, router_logs: DataFrame,
                    decimals: int = 18) -> DataFrame:
    """One row per distinct issue/redeem log of a product, with route type.

    A log is kept when ``set_token`` is a product's token and the module
    serves that product's issuance model.  ``contract_use_type`` is
    ``Exchange`` when a router log shares the transaction hash and the
    direction, else ``Standard``; router hashes are made distinct first so
    several router logs never repeat an event.
    """
    logs = issuance_logs.dropDuplicates().withColumn("_model", _module_model())
    prods = products.select(F.col("token_address"), "symbol", F.col("issuance_model").alias("_model"))
    kept = logs.join(prods, (logs["set_token"] == prods["token_address"]) & (logs["_model"] == prods["_model"]),
                     "inner").drop(prods["_model"])
    routed = (router_logs.select("evt_tx_hash", "direction").dropDuplicates()
              .withColumn("_routed", F.lit(True)))
    flagged = kept.join(routed, on=["evt_tx_hash", "direction"], how="left")
    return flagged.select(
        "evt_block_time", "evt_tx_hash", "evt_index", "module", logs["set_token"].alias("token_address"),
        "symbol",
        F.when(F.col("_routed"), "Exchange").otherwise("Standard").alias("contract_use_type"),
        F.when(F.col("direction") == "issue", "Issue").when(F.col("direction") == "redeem", "Redeem")
        .alias("evt_type"),
        F.col("account").alias("wallet_address"),
        scale("quantity", decimals).alias("amount"),
    )


def issuance_daily(events: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gap-filled daily issued/redeemed/net/gross units and running supply per symbol.

    Days run from each symbol's first event day to ``as_of`` inclusive;
    events after ``as_of`` are ignored.  The window runs per symbol over at
    most one row per calendar day.
    """
    end = F.lit(str(as_of)).cast("date")
    ev = events.withColumn("day", F.to_date("evt_block_time")).filter(F.col("day") <= end)
    daily = ev.groupBy("symbol", "day").agg(
        F.sum(F.when(F.col("evt_type") == "Issue", F.col("amount"))).alias("issued"),
        F.sum(F.when(F.col("evt_type") == "Redeem", F.col("amount"))).alias("redeemed"),
    )
    starts = ev.groupBy("symbol").agg(F.min("day").alias("first_day"))
    grid = spine(starts, ["symbol"], "first_day", end, "day", out_col="day")
    filled = grid.join(daily, on=["symbol", "day"], how="left").select(
        "symbol", "day",
        F.coalesce("issued", F.lit(0.0)).alias("issued_amount"),
        F.coalesce("redeemed", F.lit(0.0)).alias("redeemed_amount"),
    ).withColumn("net_amount", F.col("issued_amount") - F.col("redeemed_amount")) \
     .withColumn("gross_amount", F.col("issued_amount") + F.col("redeemed_amount"))
    return running_total(filled, ["symbol"], "day", ["net_amount"], ["supply"])


def calendar_spine(events: DataFrame, as_of: dt.date | str, grain: str = "day") -> DataFrame:
    """Bucket spine per symbol from its first issuance event to the end of ``as_of``.

    ``grain`` is ``day``, ``hour`` or ``minute``; the first bucket is the first
    event truncated to the grain, the last is the last bucket of the
    ``as_of`` date.
    """
    as_of_date = F.lit(str(as_of)).cast("date")
    starts = events.groupBy("symbol").agg(F.min("evt_block_time").alias("first_time"))
    if grain == "day":
        out = spine(starts.withColumn("first_time", F.to_date("first_time")), ["symbol"], "first_time",
                    as_of_date, "day", out_col="bucket")
        return out.select("symbol", F.col("bucket").cast("timestamp").alias("bucket"))
    last_bucket = F.to_timestamp(as_of_date) + F.expr("INTERVAL 1 DAY") - F.expr(
        "INTERVAL 1 HOUR" if grain == "hour" else "INTERVAL 1 MINUTE")
    starts = starts.withColumn("first_time", bucket("first_time", grain))
    return spine(starts, ["symbol"], "first_time", last_bucket, grain, out_col="bucket")


def unit_supply_lookup(daily: DataFrame, symbol: str) -> DataFrame:
    """Daily supply rows of one product symbol (exact, case-sensitive match)."""
    return daily.filter(F.col("symbol") == symbol)


def issuer_summary(events: DataFrame) -> DataFrame:
    """Per wallet and product: units issued, redeemed, via routers, activity span."""
    issued = F.sum(F.when(F.col("evt_type") == "Issue", F.col("amount")).otherwise(0.0))
    redeemed = F.sum(F.when(F.col("evt_type") == "Redeem", F.col("amount")).otherwise(0.0))
    return events.groupBy("wallet_address", "symbol").agg(
        issued.alias("issued"),
        redeemed.alias("redeemed"),
        F.sum(F.when(F.col("contract_use_type") == "Exchange", F.col("amount")).otherwise(0.0)).alias("via_exchange"),
        F.count(F.lit(1)).alias("events"),
        F.min("evt_block_time").alias("first_at"),
        F.max("evt_block_time").alias("last_at"),
    ).select("wallet_address", "symbol", "issued", "redeemed", (F.col("issued") - F.col("redeemed")).alias("net"),
             "via_exchange", "events", "first_at", "last_at")


def exchange_issuance_share(events: DataFrame) -> DataFrame:
    """Daily share of units issued / redeemed through exchange routers."""
    out = events.groupBy("symbol", F.to_date("evt_block_time").alias("day"), "evt_type").agg(
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("contract_use_type") == "Exchange", F.col("amount")).otherwise(0.0)).alias("exchange_amount"),
        F.count(F.lit(1)).alias("events"),
    )
    return out.select("symbol", "day", "evt_type", "total_amount", "exchange_amount",
                      F.try_divide("exchange_amount", F.nullif("total_amount", F.lit(0.0))).alias("exchange_share"),
                      "events")


def router_attribution(events: DataFrame, router_logs: DataFrame, address_book: DataFrame) -> DataFrame:
    """Daily issued and redeemed units per product and router contract.

    An event is routed through every distinct router contract that logged
    the same transaction and direction.  When a transaction holds logs of
    k routers, each router is credited 1/k of the event's units, so the
    routers and the ``Direct`` row (no router, ``router`` NULL) of a day
    add up to the day's total.  ``events`` counts the events a router took
    part in; ``share`` is the router's part of the day's units of that
    product and event type.  Router names come from the cleaned address
    book (:func:`ledgerlens.operators.registry.address_book_clean`).
    """
    routers = (router_logs.select("evt_tx_hash", "direction", F.col("contract_address").alias("router"))
               .dropDuplicates()
               .groupBy("evt_tx_hash", "direction").agg(F.collect_set("router").alias("_routers")))
    direction = F.when(F.col("evt_type") == "Issue", "issue").when(F.col("evt_type") == "Redeem", "redeem")
    keyed = events.select("symbol", F.to_date("evt_block_time").alias("day"), "evt_type", "evt_tx_hash",
                          direction.alias("direction"), "amount")
    routed = keyed.join(routers, on=["evt_tx_hash", "direction"], how="left")
    legs = routed.select("symbol", "day", "evt_type", F.explode_outer("_routers").alias("router"),
                         (F.col("amount") / F.greatest(F.coalesce(F.size("_routers"), F.lit(1)), F.lit(1)))
                         .alias("_units"))
    per_router = legs.groupBy("symbol", "day", "evt_type", "router").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), F.sum("_units").alias("amount"))
    # One row per router of a (product, day, type): the window holds a handful of rows.
    day_total = F.sum("amount").over(Window.partitionBy("symbol", "day", "evt_type"))
    names = address_book.select(F.col("address").alias("router"), F.col("name").alias("router_name"))
    out = per_router.join(names, on="router", how="left")
    return out.select("symbol", "day", "evt_type",
                      F.when(F.col("router").isNull(), "Direct").otherwise("Exchange").alias("route"),
                      "router", "router_name", "events", "amount",
                      F.try_divide(F.col("amount"), F.nullif(day_total, F.lit(0.0))).alias("share"))


def issuance_size_distribution(events: DataFrame) -> DataFrame:
    """Issue and redeem events per product, month and order-of-magnitude size band.

    ``size_band`` is the power of ten at or below the event's units
    (``floor(log10(amount))``: 0 for 1 to under 10 units, -2 for 0.01 to
    under 0.1, ...); events of zero or NULL units fall in a NULL band.
    """
    band = F.when(F.col("amount") > 0, F.floor(F.log10("amount"))).cast("int")
    return events.groupBy("symbol", F.trunc(F.to_date("evt_block_time"), "month").alias("month"), "evt_type",
                          band.alias("size_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), F.sum("amount").alias("amount"),
        F.countDistinct("wallet_address").cast("bigint").alias("wallets"))
