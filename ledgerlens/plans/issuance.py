"""Issuance jobs: event view, daily supply, spines and issuer summaries.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs that other jobs read publish their result as a
session view (``issuance_events``, ``issuance_daily``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import issuance as ops
from ledgerlens.operators.registry import address_book_clean
from ledgerlens.plans.defaults import AS_OF_DATE, PRODUCT
from ledgerlens.sources import Tables


def issuance_events_view(tables: Tables) -> DataFrame:
    events = ops.issuance_events(tables.issuance_logs, tables.products, tables.router_logs)
    events.createOrReplaceTempView("issuance_events")
    return events


def issuance_daily_view(tables: Tables, as_of: str = AS_OF_DATE) -> DataFrame:
    daily = ops.issuance_daily(issuance_events_view(tables), as_of)
    daily.createOrReplaceTempView("issuance_daily")
    return daily


def issuance_events(spark: SparkSession, root: str) -> DataFrame:
    """Normalised issue/redeem events of every product, published as ``issuance_events``."""
    return issuance_events_view(Tables(spark, root))


def issuance_daily(spark: SparkSession, root: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Gap-filled daily issuance and running supply per product, published as ``issuance_daily``."""
    return issuance_daily_view(Tables(spark, root), as_of)


def calendar_spine(spark: SparkSession, root: str, as_of: str = AS_OF_DATE, grain: str = "day") -> DataFrame:
    """Bucket spine per product from its first issuance event to ``as_of``."""
    return ops.calendar_spine(issuance_events_view(Tables(spark, root)), as_of, grain)


def unit_supply_lookup(spark: SparkSession, root: str, symbol: str = PRODUCT,
                       as_of: str = AS_OF_DATE) -> DataFrame:
    """Daily supply rows of one product."""
    return ops.unit_supply_lookup(issuance_daily_view(Tables(spark, root), as_of), symbol)


def issuer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and product issuance totals and activity span."""
    return ops.issuer_summary(issuance_events_view(Tables(spark, root)))


def exchange_issuance_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of issuance routed through exchanges."""
    return ops.exchange_issuance_share(issuance_events_view(Tables(spark, root)))


def router_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Daily issuance and redemption units per product and router contract."""
    t = Tables(spark, root)
    return ops.router_attribution(issuance_events_view(t), t.router_logs,
                                  address_book_clean(t.address_labels))


def issuance_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Issue and redeem events per product, month and size band."""
    return ops.issuance_size_distribution(issuance_events_view(Tables(spark, root)))
