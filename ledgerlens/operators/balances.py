"""Daily balance snapshots: holders, top holders, concentration, leverage.

``balances_daily`` may repeat a row or hold two rows for one (day, wallet,
token); repeats count once and the remaining rows of a key are summed.
Top-k selections use ``row_number`` filters, which Spark turns into a
per-partition group limit before the shuffle, so a token with millions of
holders is cut down map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.units import ZERO_ADDRESS


def wallet_day_amounts(balances: DataFrame, token: bytes | None = None) -> DataFrame:
    """Distinct balance rows summed per (day, wallet, token); ``day`` as a date."""
    rows = balances if token is None else balances.filter(F.col("token_address") == F.lit(token))
    return rows.dropDuplicates().groupBy(
        F.to_date("day").alias("day"), F.col("wallet_address").alias("wallet"), F.col("token_address").alias("token")
    ).agg(F.sum("amount").alias("amount"))


def daily_holders(balances: DataFrame, token: bytes, burn_address: bytes = ZERO_ADDRESS) -> DataFrame:
    """Wallets with a positive balance per day and their mean balance."""
    rows = (balances.filter((F.col("token_address") == F.lit(token)) & (F.col("amount") > 0)
                            & (F.col("wallet_address") != F.lit(burn_address)))
            .dropDuplicates())
    per_wallet = rows.groupBy(F.to_date("day").alias("day"), "wallet_address").agg(F.sum("amount").alias("amount"))
    return per_wallet.groupBy("day").agg(F.count(F.lit(1)).alias("holders"), F.avg("amount").alias("mean_amount"))


def top_holders_latest(balances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest holders of each token on the token's last balance day."""
    dated = balances.withColumn("_date", F.to_date("day"))
    last_day = dated.groupBy("token_address").agg(F.max("_date").alias("_date"))
    # Only the last day's rows are de-duplicated and summed, not the whole history.
    latest = wallet_day_amounts(dated.join(last_day, on=["token_address", "_date"], how="left_semi").drop("_date"))
    latest = latest.filter(F.col("amount") > 0)
    totals = latest.groupBy("token").agg(F.sum("amount").alias("_total"))
    w = Window.partitionBy("token").orderBy(F.col("amount").desc(), F.col("wallet").asc())
    top = latest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, on="token", how="inner").select(
        "token", "day", "rank", "wallet", "amount", (F.col("amount") / F.col("_total")).alias("share"))


def holder_concentration_daily(balances: DataFrame, token: bytes, top_n: int = 10) -> DataFrame:
    """Holders, total balance and the share held by the ``top_n`` largest wallets per day."""
    amounts = (wallet_day_amounts(balances, token)
               .filter((F.col("amount") > 0) & (F.col("wallet") != F.lit(ZERO_ADDRESS))))
    totals = amounts.groupBy("day").agg(F.count(F.lit(1)).alias("holders"), F.sum("amount").alias("total"))
    w = Window.partitionBy("day").orderBy(F.col("amount").desc(), F.col("wallet").asc())
    top = (amounts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_n)
           .groupBy("day").agg(F.sum("amount").alias("top10")))
    return totals.join(top, on="day", how="inner").select(
        "day", "holders", "total", "top10",
        F.try_divide("top10", F.nullif("total", F.lit(0.0))).alias("top10_share"))


def leverage_ratio_daily(balances: DataFrame, wallet: bytes, collateral: bytes, debt: bytes) -> DataFrame:
    """Collateral and debt balance of one wallet per day and leverage c / (c - d)."""
    rows = (balances.filter((F.col("wallet_address") == F.lit(wallet))
                            & F.col("token_address").isin(F.lit(collateral), F.lit(debt)))
            .dropDuplicates())
    is_c = F.col("token_address") == F.lit(collateral)
    is_d = F.col("token_address") == F.lit(debt)
    daily = rows.groupBy(F.to_date("day").alias("day")).agg(
        F.sum(F.when(is_c, F.col("amount"))).alias("collateral"),
        F.sum(F.when(is_d, F.col("amount"))).alias("debt"),
        F.max(is_c.cast("int")).alias("_has_c"), F.max(is_d.cast("int")).alias("_has_d"))
    both = daily.filter((F.col("_has_c") == 1) & (F.col("_has_d") == 1))
    gap = F.col("collateral") - F.col("debt")
    return both.select("day", "collateral", "debt",
                       F.when(gap != 0, F.col("collateral") / gap).alias("leverage"))
