"""Token transfer analytics: flows, supply, balances, activity, rankings.

Transfer logs may be delivered twice; every operator here first keeps each
distinct row once.  Raw amounts stay ``decimal(38,0)`` and are summed
exactly (NULL on overflow).  Wallet-level counts use two aggregation
phases -- first by (group, address), then by group -- so a hot token or
wallet is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import cumulative_as_of, spine
from ledgerlens.functions.units import ZERO_ADDRESS, exact_running_sum, exact_sub, exact_sum, scale, trimmed
from ledgerlens.session import materialise

def raw_zero():
    """Zero as a raw decimal(38,0) amount."""
    return F.lit(0).cast("decimal(38,0)")


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    return transfers.dropDuplicates()


def valued_transfers(transfers: DataFrame) -> DataFrame:
    """Distinct transfers with a decoded (non-NULL) value."""
    return distinct_transfers(transfers).filter(F.col("value").isNotNull())


def transfer_legs(transfers: DataFrame, *extra: str) -> DataFrame:
    """Two legs per transfer: the receiver's inflow and the sender's outflow.

    Columns: token, holder, inflow, outflow, is_receiver, is_sender,
    self_leg (sender leg of a self-transfer), evt_block_time and ``extra``.
    """
    recv = F.struct(F.col("to_address").alias("holder"), F.col("value").alias("inflow"),
                    raw_zero().alias("outflow"), F.lit(True).alias("is_receiver"),
                    F.lit(False).alias("is_sender"), F.lit(False).alias("self_leg"))
    send = F.struct(F.col("from_address").alias("holder"), raw_zero().alias("inflow"),
                    F.col("value").alias("outflow"), F.lit(False).alias("is_receiver"),
                    F.lit(True).alias("is_sender"),
                    (F.col("from_address") == F.col("to_address")).alias("self_leg"))
    return transfers.select(F.col("contract_address").alias("token"), "evt_block_time", *extra,
                            F.explode(F.array(recv, send)).alias("_leg")).select(
        "token", "evt_block_time", *extra, "_leg.*")


def signed_transfer_flows(transfers: DataFrame) -> DataFrame:
    """Units received, sent and net per token, holder and minute (raw, exact)."""
    legs = transfer_legs(valued_transfers(transfers))
    out = legs.groupBy("token", "holder", F.date_trunc("minute", "evt_block_time").alias("minute")).agg(
        exact_sum("inflow").alias("inflow"), exact_sum("outflow").alias("outflow"))
    return out.withColumn("net", exact_sub(F.col("inflow"), F.col("outflow")))


def scaled_transfers(transfers: DataFrame, decimals: DataFrame) -> DataFrame:
    """Distinct transfers with ``amount`` = value / 10^decimals of the token."""
    dec = decimals.select("contract_address", "decimals")
    out = distinct_transfers(transfers).join(dec, on="contract_address", how="left")
    return out.select("contract_address", "from_address", "to_address", "value", "evt_block_time",
                      "evt_block_number", "evt_tx_hash", "evt_index", "decimals",
                      scale(F.col("value"), F.col("decimals")).alias("amount"))


def token_supply_daily(transfers: DataFrame, as_of: str) -> DataFrame:
    """Daily minted, burned, net and running supply of every token (raw, exact).

    Days run from the token's first mint or burn day to ``as_of``; quiet
    days give 0.
    """
    zero = F.lit(ZERO_ADDRESS)
    moves = valued_transfers(transfers).filter((F.col("from_address") == zero) | (F.col("to_address") == zero))
    daily = moves.groupBy(F.col("contract_address").alias("token"), F.to_date("evt_block_time").alias("day")).agg(
        exact_sum(F.when(F.col("from_address") == zero, F.col("value")).otherwise(raw_zero())).alias("_minted"),
        exact_sum(F.when(F.col("to_address") == zero, F.col("value")).otherwise(raw_zero())).alias("_burned"),
    )
    starts = daily.groupBy("token").agg(F.min("day").alias("_first"))
    grid = spine(starts, ["token"], "_first", F.lit(as_of).cast("date"), "day", out_col="day")
    # Spine and fact rows in one window per token (fact first within a day): the dense
    # series is shuffled once.  Spine rows add a raw zero, so only a fact whose sum
    # overflowed (NULL) turns the running supply NULL from that day on.
    facts = daily.select("token", "day", "_minted", "_burned",
                         exact_sub(F.col("_minted"), F.col("_burned")).alias("_net"), F.lit(0).alias("_side"))
    rows = facts.unionByName(grid.select("token", "day", raw_zero().alias("_net"), F.lit(1).alias("_side")),
                             allowMissingColumns=True)
    order = Window.partitionBy("token").orderBy("day", "_side")
    same_day = (F.lag("_side").over(order) == 0) & (F.lag("day").over(order) == F.col("day"))
    minted = F.when(same_day, F.lag("_minted").over(order)).otherwise(raw_zero())
    burned = F.when(same_day, F.lag("_burned").over(order)).otherwise(raw_zero())
    out = rows.select("token", "day", "_side", minted.alias("minted"), burned.alias("burned"),
                      exact_running_sum("_net", order.rowsBetween(Window.unboundedPreceding, 0)).alias("supply"))
    return out.filter(F.col("_side") == 1).select(
        "token", "day", "minted", "burned", exact_sub(F.col("minted"), F.col("burned")).alias("net"), "supply")


def wallet_token_balances(transfers: DataFrame, as_of: str) -> DataFrame:
    """Balance (received - sent, raw, exact) and transfer count of every wallet and token."""
    valid = valued_transfers(transfers.filter(F.col("evt_block_time") <= F.lit(as_of).cast("timestamp")))
    legs = transfer_legs(valid)
    out = legs.groupBy("token", F.col("holder").alias("wallet")).agg(
        exact_sum("inflow").alias("_in"), exact_sum("outflow").alias("_out"),
        F.sum(F.when(F.col("self_leg"), 0).otherwise(1)).cast("bigint").alias("transfers"))
    return out.select("token", "wallet", exact_sub(F.col("_in"), F.col("_out")).alias("balance"), "transfers")


def wallet_day_net_units(transfers: DataFrame, token: bytes, decimals: int = 18) -> DataFrame:
    """Net units (received - sent, scaled) per wallet and UTC day for one token."""
    legs = transfer_legs(valued_transfers(transfers.filter(F.col("contract_address") == F.lit(token))))
    return legs.groupBy(F.col("holder").alias("wallet"), F.to_date("evt_block_time").alias("day")).agg(
        F.sum(scale("inflow", decimals) - scale("outflow", decimals)).alias("net"))


def balance_reconciliation(balances_daily: DataFrame, transfers: DataFrame, token: bytes,
                           decimals: int = 18, rel_tol: float = 1e-6) -> DataFrame:
    """Reported daily balances of one token that disagree with transfer-derived balances."""
    reported = (balances_daily.filter(F.col("token_address") == F.lit(token)).dropDuplicates()
                .groupBy(F.to_date("day").alias("day"), F.col("wallet_address").alias("wallet"))
                .agg(F.sum("amount").alias("reported")))
    net = wallet_day_net_units(transfers, token, decimals)
    both = cumulative_as_of(reported, net, ["wallet"], "day", "net", "derived")
    diff = F.col("reported") - F.col("derived")
    return (both.withColumn("difference", diff)
            .filter(F.abs(diff) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col("derived"))))
            .select("day", "wallet", "reported", "derived", "difference"))


def supply_reconciliation(daily: DataFrame, transfers: DataFrame, products: DataFrame,
                          decimals: int = 18, rel_tol: float = 1e-9) -> DataFrame:
    """Daily product supply from issuance events against supply from mints and burns."""
    zero = F.lit(ZERO_ADDRESS)
    prods = products.select(F.col("token_address").alias("contract_address"), "symbol")
    own = transfers.join(prods, on="contract_address", how="left_semi")
    moves = (valued_transfers(own).filter((F.col("from_address") == zero) | (F.col("to_address") == zero))
             .join(prods, on="contract_address", how="inner"))
    signed = (F.when(F.col("from_address") == zero, scale("value", decimals)).otherwise(0.0)
              - F.when(F.col("to_address") == zero, scale("value", decimals)).otherwise(0.0))
    net = moves.groupBy("symbol", F.to_date("evt_block_time").alias("day")).agg(F.sum(signed).alias("net"))
    grid = daily.select("symbol", "day", F.col("supply").alias("event_supply"))
    both = cumulative_as_of(grid, net, ["symbol"], "day", "net", "transfer_supply")
    diff = F.col("event_supply") - F.col("transfer_supply")
    return both.select(
        "symbol", "day", "event_supply", "transfer_supply", diff.alias("difference"),
        (F.abs(diff) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col("event_supply")))).alias("mismatch"))


def _address_phase(transfers: DataFrame, group_cols: list[str]) -> DataFrame:
    """Phase one of wallet counts: one row per (group, address) with role flags.

    ``s``/``r`` flag a sender / receiver; ``n`` counts each transfer once
    (on its sender leg).
    """
    roles = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(0).alias("s"), F.lit(1).alias("r"), F.lit(0).alias("n")),
        F.struct(F.col("from_address").alias("address"), F.lit(1).alias("s"), F.lit(0).alias("r"), F.lit(1).alias("n")),
    )
    legs = transfers.select(*group_cols, F.explode(roles).alias("_l")).select(*group_cols, "_l.*")
    return legs.groupBy(*group_cols, "address").agg(
        F.max("s").alias("s"), F.max("r").alias("r"), F.sum("n").alias("n"))


def daily_active_wallets(transfers: DataFrame) -> DataFrame:
    """Distinct senders, receivers and active wallets per token and UTC day (exact)."""
    base = distinct_transfers(transfers).select(
        F.col("contract_address").alias("token"), F.to_date("evt_block_time").alias("day"),
        "from_address", "to_address")
    per_address = _address_phase(base, ["token", "day"])
    real = F.col("address") != F.lit(ZERO_ADDRESS)
    return per_address.groupBy("token", "day").agg(
        F.sum(F.when(real, F.col("s")).otherwise(0)).cast("bigint").alias("senders"),
        F.sum(F.when(real, F.col("r")).otherwise(0)).cast("bigint").alias("receivers"),
        F.sum(F.when(real, 1).otherwise(0)).cast("bigint").alias("active"),
        F.sum("n").cast("bigint").alias("transfers"),
    )


def daily_active_wallets_approx(transfers: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct active wallets per token and day; exact transfer count.

    One pass with a HyperLogLog sketch of ``2 ** precision`` registers, merged
    map-side: about 1.6% relative standard error at 12.  Small groups are
    kept as lists inside the sketch and counted exactly.
    """
    base = distinct_transfers(transfers).select(
        F.col("contract_address").alias("token"), F.to_date("evt_block_time").alias("day"),
        "from_address", "to_address")
    zero = F.lit(ZERO_ADDRESS)
    # Two legs per transfer; the sender's carries the count.  The zero address becomes NULL, which the sketch skips.
    legs = base.select("token", "day", F.explode(F.array(
        F.struct(F.when(F.col("from_address") != zero, F.col("from_address")).alias("address"), F.lit(1).alias("n")),
        F.struct(F.when(F.col("to_address") != zero, F.col("to_address")).alias("address"), F.lit(0).alias("n")),
    )).alias("_l")).select("token", "day", "_l.*")
    sketch = legs.groupBy("token", "day").agg(F.sum("n").cast("bigint").alias("transfers"),
                                              F.hll_sketch_agg("address", precision).alias("_sketch"))
    return sketch.select("token", "day", F.hll_sketch_estimate("_sketch").cast("bigint").alias("active_approx"), "transfers")


def top_tokens_daily(transfers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tokens with most distinct transfers per UTC day (ties: smaller address)."""
    base = distinct_transfers(transfers).select(
        F.col("contract_address").alias("token"), F.to_date("evt_block_time").alias("day"), "from_address")
    per_sender = base.groupBy("token", "day", "from_address").agg(F.count(F.lit(1)).alias("_n"))
    per_token = per_sender.groupBy("token", "day").agg(
        F.sum("_n").cast("bigint").alias("transfers"), F.count(F.lit(1)).cast("bigint").alias("senders"))
    w = Window.partitionBy("day").orderBy(F.col("transfers").desc(), F.col("token").asc())
    return (per_token.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", "rank", "token", "transfers", "senders"))


def wallet_first_seen(transfers: DataFrame) -> DataFrame:
    """First and last activity, first received token and tokens touched per wallet."""
    base = distinct_transfers(transfers)
    legs = base.select(
        F.col("contract_address").alias("token"), "evt_block_time",
        F.explode(F.array(
            F.struct(F.col("to_address").alias("address"), F.lit(True).alias("received")),
            F.struct(F.col("from_address").alias("address"), F.lit(False).alias("received")),
        )).alias("_l")).select("token", "evt_block_time", "_l.*")
    legs = legs.filter(F.col("address") != F.lit(ZERO_ADDRESS))
    per_token = legs.groupBy("address", "token").agg(
        F.min("evt_block_time").alias("_first"), F.max("evt_block_time").alias("_last"),
        F.min(F.when(F.col("received"), F.col("evt_block_time"))).alias("_first_recv"))
    return per_token.groupBy("address").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.min(F.when(F.col("_first_recv").isNotNull(), F.struct("_first_recv", "token"))).getField("token")
        .alias("first_token"),
        F.count(F.lit(1)).cast("bigint").alias("tokens"))


def product_flows_daily(transfers: DataFrame, products: DataFrame, decimals: int = 18) -> DataFrame:
    """Daily mints, burns, other moves and distinct wallets of every product token."""
    zero = F.lit(ZERO_ADDRESS)
    prods = products.select(F.col("token_address").alias("contract_address"), "symbol")
    own = transfers.join(prods, on="contract_address", how="left_semi")
    base = valued_transfers(own).join(prods, on="contract_address", how="inner") \
        .withColumn("day", F.to_date("evt_block_time"))
    is_mint = F.col("from_address") == zero
    is_burn = (F.col("to_address") == zero) & ~is_mint
    units = scale("value", decimals)
    flows = base.groupBy("symbol", "day").agg(
        F.sum(F.when(is_mint, 1).otherwise(0)).cast("bigint").alias("mints"),
        F.sum(F.when(is_mint, units).otherwise(0.0)).alias("minted"),
        F.sum(F.when(is_burn, 1).otherwise(0)).cast("bigint").alias("burns"),
        F.sum(F.when(is_burn, units).otherwise(0.0)).alias("burned"),
        F.sum(F.when(~is_mint & ~is_burn, 1).otherwise(0)).cast("bigint").alias("moves"),
        F.sum(F.when(~is_mint & ~is_burn, units).otherwise(0.0)).alias("moved"),
    )
    addresses = base.select("symbol", "day", F.explode(F.array("from_address", "to_address")).alias("address")) \
        .filter(F.col("address") != zero).dropDuplicates()
    wallets = addresses.groupBy("symbol", "day").agg(F.count(F.lit(1)).cast("bigint").alias("wallets"))
    return flows.join(wallets, on=["symbol", "day"], how="left").select(
        "symbol", "day", "mints", "minted", "burns", "burned", "moves", "moved",
        F.coalesce("wallets", F.lit(0)).cast("bigint").alias("wallets"))


def coheld_tokens(transfers: DataFrame, labels: DataFrame, product: bytes, as_of: str) -> DataFrame:
    """Every other token that holders of ``product`` hold, with their number and share and all its holders.

    The zero address and addresses labelled as contracts hold nothing here.
    """
    contracts = labels.filter(F.lower(trimmed("label_type")) == "contract").select(F.col("address").alias("wallet"))
    held = materialise(wallet_token_balances(transfers, as_of)
                       .filter((F.col("balance") > 0) & (F.col("wallet") != F.lit(ZERO_ADDRESS)))
                       .join(contracts, on="wallet", how="left_anti").select("token", "wallet"))
    owners = held.filter(F.col("token") == F.lit(product)).select("wallet", F.lit(1).alias("_own"))
    counts = (held.filter(F.col("token") != F.lit(product)).join(owners, on="wallet", how="left").groupBy("token")
              .agg(F.count("_own").alias("holders"), F.count(F.lit(1)).alias("wallets")).filter(F.col("holders") > 0))
    return counts.select("token", "holders", (F.col("holders") / F.lit(owners.count())).alias("holder_share"), "wallets")
