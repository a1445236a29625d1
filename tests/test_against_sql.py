"""Each job with reference SQL must equal DuckDB's answer over the same tables.

The reference SQL files sit beside the operators (``ledgerlens/operators/sql``)
and state each result in plain SQL (windows, ``generate_series``, joins),
independently of the Spark formulation (two-level prefix sums, unions
instead of joins, struct-min de-duplication).
"""

from __future__ import annotations

from pathlib import Path

import pytest
from compare import assert_same

from ledgerlens.plans import chain, cohorts, issuance, market, product

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerlens" / "operators" / "sql"

# job function and result key of every job with reference SQL
JOBS = {
    "issuance_events": (issuance.issuance_events, None),
    "issuance_daily": (issuance.issuance_daily, ["symbol", "day"]),
    "unit_supply_lookup": (issuance.unit_supply_lookup, ["day"]),
    "calendar_spine": (issuance.calendar_spine, ["symbol", "bucket"]),
    "issuer_summary": (issuance.issuer_summary, ["wallet_address", "symbol"]),
    "exchange_issuance_share": (issuance.exchange_issuance_share, ["symbol", "day", "evt_type"]),
    "router_attribution": (issuance.router_attribution, ["symbol", "day", "evt_type", "router"]),
    "issuance_size_distribution": (issuance.issuance_size_distribution, ["symbol", "month", "evt_type", "size_band"]),
    "daily_avg_price": (market.daily_avg_price, ["symbol", "contract_address", "day"]),
    "hourly_price_fill": (market.hourly_price_fill, ["symbol", "contract_address", "hour"]),
    "price_gap_report": (market.price_gap_report, ["symbol", "contract_address", "gap_start"]),
    "signed_transfer_flows": (chain.signed_transfer_flows, ["token", "holder", "minute"]),
    "token_supply_daily": (chain.token_supply_daily, ["token", "day"]),
    "event_log_audit": (chain.event_log_audit, ["table_name"]),
    "coheld_tokens": (chain.coheld_tokens, ["token"]),
    "pool_fee_revenue_daily": (market.pool_fee_revenue_daily, ["pool", "day"]),
    "wallet_token_balances": (chain.wallet_token_balances, ["token", "wallet"]),
    "top_tokens_daily": (chain.top_tokens_daily, ["day", "rank"]),
    "daily_active_wallets": (chain.daily_active_wallets, ["token", "day"]),
    "wallet_first_seen": (chain.wallet_first_seen, ["address"]),
    "product_flows_daily": (chain.product_flows_daily, ["symbol", "day"]),
    "failed_tx_daily": (chain.failed_tx_daily, ["day"]),
    "scaled_transfers": (chain.scaled_transfers, None),
    "balance_reconciliation": (chain.balance_reconciliation, ["day", "wallet"]),
    "supply_reconciliation": (chain.supply_reconciliation, ["symbol", "day"]),
    "daily_holders": (chain.daily_holders, ["day"]),
    "top_holders_latest": (chain.top_holders_latest, ["token", "rank"]),
    "holder_concentration_daily": (chain.holder_concentration_daily, ["day"]),
    "address_book_clean": (chain.address_book_clean, ["address"]),
    "factory_registry": (chain.factory_registry, None),
    "set_components_initial": (chain.set_components_initial, ["set_token", "created_at", "position"]),
    "set_creation_registry": (chain.set_creation_registry, ["set_token"]),
    "trade_dedup": (market.trade_dedup, ["tx_hash", "trace_address", "evt_index"]),
    "dex_trade_volume": (market.dex_trade_volume, ["day"]),
    "dex_volume_by_project": (market.dex_volume_by_project, ["day", "project", "version"]),
    "pool_price_feed": (market.pool_price_feed, ["pool", "hour"]),
    "pool_price_feed_all_pools": (market.pool_price_feed_all_pools, ["pool", "hour"]),
    "pool_swap_volume_daily": (market.pool_swap_volume_daily, ["pool", "day"]),
    "pool_reserves_daily": (market.pool_reserves_daily, ["pool", "day"]),
    "lp_activity_by_provider": (market.lp_activity_by_provider, ["pool", "provider"]),
    "component_prices": (market.component_prices, ["day", "component_address"]),
    "position_ratio": (product.position_ratio, ["day"]),
    "daily_tvl": (product.daily_tvl, ["day"]),
    "component_weights_daily": (product.component_weights_daily, ["day", "set_address", "component_address"]),
    "leverage_ratio_daily": (product.leverage_ratio_daily, ["day"]),
    "median_borrow_rate_daily": (product.median_borrow_rate_daily, ["day"]),
    "staking_share_apy": (product.staking_share_apy, ["evt_block_time", "evt_tx_hash"]),
    "as_of_fill": (product.as_of_fill, ["day"]),
    "leveraged_staking_yield": (product.leveraged_staking_yield, ["day"]),
    "mint_redeem_volume_usd": (product.mint_redeem_volume_usd, ["day"]),
    "streaming_fee_revenue": (product.streaming_fee_revenue, ["day"]),
    "incentivised_liquidity": (product.incentivised_liquidity, ["day"]),
    "lp_staking_positions": (product.lp_staking_positions, ["wallet"]),
    "nav_aum_daily_close": (product.nav_aum_daily_close, ["day"]),
    "market_premium": (product.market_premium, ["hour"]),
    "market_premium_30d": (product.market_premium_30d, ["hour"]),
    "wallet_movements": (cohorts.wallet_movements, None),
    "round_trip_wallets": (cohorts.round_trip_wallets, ["address"]),
    "running_exposure": (cohorts.running_exposure, None),
    "wallet_cohorts": (cohorts.wallet_cohorts, ["address"]),
    "daily_wallet_balance": (cohorts.daily_wallet_balance, ["address", "dt"]),
    "mature_cohort_days": (cohorts.mature_cohort_days, ["address", "dt"]),
    "cohort_retention": (cohorts.cohort_retention, ["cohort", "day"]),
    "holder_growth": (cohorts.holder_growth, ["exposure", "cohort"]),
    "repeat_buyers": (cohorts.repeat_buyers, ["dt", "buys"]),
    "wallet_holding_periods": (cohorts.wallet_holding_periods, ["address"]),
    "nav_all_products_daily": (product.nav_all_products_daily, ["set_address", "day"]),
    "product_risk_return": (product.product_risk_return, ["symbol", "period_days"]),
    "lp_position_returns": (market.lp_position_returns, ["pool", "provider"]),
    "nav_attribution_monthly": (product.nav_attribution_monthly, ["set_address", "component_address", "month"]),
    "liquidity_rewards_payout": (product.liquidity_rewards_payout, ["month", "wallet"]),
    "owner_clusters": (chain.owner_clusters, ["wallet"]),
    "sandwich_trades": (market.sandwich_trades, None),
    "holder_pnl": (cohorts.holder_pnl, ["address"]),
}

NONE_GIVEN = {"sandwich_trades"}  # the test tables hold no such rows; made-up ones are compared in test_lots_and_traces

WITH_SQL = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_file_has_a_job():
    assert set(WITH_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, sf01, name):
    job, key = JOBS[name]
    sql = (SQL_DIR / f"{name}.sql").read_text()
    rows = assert_same(job(spark, sf01), sql, sf01, key, rel=1e-7, abs_tol=1e-7)
    assert rows > 0 or name in NONE_GIVEN
