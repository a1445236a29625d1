"""Chain-wide jobs: transfers, balances, activity, registries and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.lookups import normalised_label_type, product_address
from ledgerlens.operators import audit, balances, clusters, prices, registry, tracing, transfers
from ledgerlens.plans import defaults as D
from ledgerlens.plans.issuance import issuance_daily_view
from ledgerlens.sources import Tables


def signed_transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Units received, sent and net per token, holder and minute."""
    return transfers.signed_transfer_flows(Tables(spark, root).token_transfers)


def scaled_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transfers with amounts in token units."""
    t = Tables(spark, root)
    return transfers.scaled_transfers(t.token_transfers, prices.token_decimals(t.minute_prices, t.products))


def token_supply_daily(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Daily minted, burned and running supply of every token."""
    return transfers.token_supply_daily(Tables(spark, root).token_transfers, as_of)


def wallet_token_balances(spark: SparkSession, root: str, as_of: str = D.AS_OF_TIME) -> DataFrame:
    """Balance of every wallet in every token at ``as_of``."""
    return transfers.wallet_token_balances(Tables(spark, root).token_transfers, as_of)


def balance_reconciliation(spark: SparkSession, root: str, symbol: str = D.PRODUCT) -> DataFrame:
    """Wallet-days whose reported product balance disagrees with transfers."""
    t = Tables(spark, root)
    return transfers.balance_reconciliation(t.balances_daily, t.token_transfers, product_address(t.products, symbol))


def supply_reconciliation(spark: SparkSession, root: str, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """Daily product supply from issuance events against mints and burns."""
    t = Tables(spark, root)
    return transfers.supply_reconciliation(issuance_daily_view(t, as_of), t.token_transfers, t.products)


def top_tokens_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The tokens with most transfers per day."""
    return transfers.top_tokens_daily(Tables(spark, root).token_transfers, k)


def daily_active_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct senders, receivers and active wallets per token and day."""
    return transfers.daily_active_wallets(Tables(spark, root).token_transfers)


def daily_active_wallets_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active wallets per token and day."""
    return transfers.daily_active_wallets_approx(Tables(spark, root).token_transfers)


def wallet_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last activity and first received token per wallet."""
    return transfers.wallet_first_seen(Tables(spark, root).token_transfers)


def product_flows_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mint, burn and transfer activity of every product token."""
    t = Tables(spark, root)
    return transfers.product_flows_daily(t.token_transfers, t.products)


def daily_holders(spark: SparkSession, root: str, symbol: str = D.PRODUCT) -> DataFrame:
    """Wallets with a positive product balance per day and their mean balance."""
    t = Tables(spark, root)
    return balances.daily_holders(t.balances_daily, product_address(t.products, symbol))


def top_holders_latest(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Largest holders of each token on its last balance day."""
    return balances.top_holders_latest(Tables(spark, root).balances_daily, k)


def holder_concentration_daily(spark: SparkSession, root: str, symbol: str = D.PRODUCT) -> DataFrame:
    """Share of the product held by its ten largest wallets per day."""
    t = Tables(spark, root)
    return balances.holder_concentration_daily(t.balances_daily, product_address(t.products, symbol))


def factory_registry(spark: SparkSession, root: str) -> DataFrame:
    """Factories registered with the controller and their address-book names."""
    t = Tables(spark, root)
    return registry.factory_registry(t.protocol_logs, t.address_labels)


def set_creation_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every created product token with its component counts."""
    t = Tables(spark, root)
    return registry.set_creation_registry(t.protocol_logs, t.products)


def set_components_initial(spark: SparkSession, root: str) -> DataFrame:
    """Initial components and units of every created product token."""
    return registry.set_components_initial(Tables(spark, root).protocol_logs)


def address_book_clean(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned address-book entry per address."""
    return registry.address_book_clean(Tables(spark, root).address_labels)


def decoded_table_catalog(spark: SparkSession, root: str, schemas: list[str] | None = None) -> DataFrame:
    """Decoded event tables implied by the decoded protocol and pool logs, split into parts."""
    t = Tables(spark, root)
    logs = t.protocol_logs.select("contract_address", "event_name").unionByName(
        t.pool_logs.select("contract_address", "event_name"))
    return registry.split_decoded_table_names(registry.decoded_event_tables(logs, t.address_labels), schemas)


def failed_tx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions, failure share and gas used."""
    return registry.failed_tx_daily(Tables(spark, root).chain_txs)


def event_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, orphans, failures, wrong times and missing days of every event table."""
    t = Tables(spark, root)
    return audit.event_log_audit({name: t.read(name) for name in audit.EVENT_COLUMNS}, t.chain_txs)


def coheld_tokens(spark: SparkSession, root: str, symbol: str = D.PRODUCT, as_of: str = D.AS_OF_TIME) -> DataFrame:
    """What else the product's holders hold."""
    t = Tables(spark, root)
    return transfers.coheld_tokens(t.token_transfers, t.address_labels, product_address(t.products, symbol), as_of)


def fund_trace(spark: SparkSession, root: str, symbol: str = D.PRODUCT, sources: DataFrame | None = None) -> DataFrame:
    """Addresses that product units from ``sources`` (by default all MEV bots of the address book) can have reached."""
    t = Tables(spark, root)
    token = product_address(t.products, symbol)
    if sources is None:
        sources = t.address_labels.filter(normalised_label_type() == "mev bot").select("address")
    return tracing.fund_trace(t.token_transfers.filter(F.col("contract_address") == F.lit(token)), t.address_labels, sources)


def owner_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The holder behind every wallet, from known owners and shared deposit addresses."""
    t = Tables(spark, root)
    return clusters.owner_clusters(t.token_transfers, t.address_labels, t.wallet_owners)
