"""Resolve named parameters (a product symbol, a labelled contract) to addresses.

Jobs are parameterised by names a person knows ("NTVLX2", "NTVLX2-WNTV
Pool"); scans filter best on a literal address, which Parquet can push
down.  Each lookup reads at most two distinct values to the driver and
fails unless exactly one address matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _single(df: DataFrame, col: str, what: str):
    rows = df.select(col).distinct().limit(2).collect()
    if len(rows) != 1:
        raise LookupError(f"expected exactly one {what}, found {len(rows) if len(rows) < 2 else 'several'}")
    return rows[0][0]


def product_address(products: DataFrame, symbol: str) -> bytes:
    """Token address of the product with this exact symbol."""
    return bytes(_single(products.filter(F.col("symbol") == symbol), "token_address",
                         f"product {symbol!r}"))


def labelled_address(labels: DataFrame, name: str) -> bytes:
    """Address whose address-book name is ``name`` (surrounding spaces ignored)."""
    return bytes(_single(labels.filter(F.trim(F.col("name")) == name), "address",
                         f"address named {name!r}"))


def priced_token_address(minute_prices: DataFrame, symbol: str) -> bytes:
    """Contract address that carries most prices under ``symbol`` (ties: smallest address).

    A symbol can appear on several addresses (copies, stray rows); the
    address with most price rows is the token's.
    """
    counts = (minute_prices.filter((F.col("symbol") == symbol) & F.col("contract_address").isNotNull())
              .groupBy("contract_address").agg(F.count(F.lit(1)).alias("_n")))
    top = counts.orderBy(F.col("_n").desc(), F.col("contract_address").asc()).limit(1).collect()
    if not top:
        raise LookupError(f"no priced token {symbol!r}")
    return bytes(top[0][0])


def normalised_label_type(col: str = "label_type") -> Column:
    """Label type compared without case or surrounding spaces."""
    return F.lower(F.trim(F.col(col)))
