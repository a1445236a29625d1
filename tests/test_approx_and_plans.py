"""Approximate jobs against exact answers, and physical-plan properties."""

from __future__ import annotations

import bisect
import contextlib
import io
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import chain, cohorts, issuance, market, product
from ledgerlens.operators import transfers
from ledgerlens.operators.rates import borrow_rates
from ledgerlens.sources import Tables, read_table


def test_active_wallets_estimate_within_error(spark, sf01):
    exact = {(bytes(r.token), r.day): r.active for r in chain.daily_active_wallets(spark, sf01).collect()}
    approx = {(bytes(r.token), r.day): (r.active_approx, r.transfers)
              for r in chain.daily_active_wallets_approx(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    far = 0
    for key, active in exact.items():
        estimate = approx[key][0]
        if active == 0:
            assert estimate == 0
            continue
        err = abs(estimate - active) / active
        if active <= 100:
            assert err <= 0.02, (key, active, estimate)
        far += err > 0.06
    assert far <= 0.01 * len(exact)
    counts = {(bytes(r.token), r.day): r.transfers for r in chain.daily_active_wallets(spark, sf01).collect()}
    assert all(approx[k][1] == counts[k] for k in counts)


def test_approx_median_rank_error(spark, sf01):
    got = product.median_borrow_rate_approx(spark, sf01).collect()
    rates = defaultdict(list)
    for r in borrow_rates(read_table(spark, sf01, "protocol_logs")).collect():
        rates[(bytes(r.reserve) if r.reserve else None, r.rate_mode, r.day)].append(r.rate)
    assert len(got) == len(rates)
    for r in got:
        values = sorted(v for v in rates[(bytes(r.reserve) if r.reserve else None, r.rate_mode, r.day)]
                        if v is not None)
        assert r.borrows == len(rates[(bytes(r.reserve) if r.reserve else None, r.rate_mode, r.day)])
        if not values:
            continue
        n = len(values)
        lo, hi = bisect.bisect_left(values, r.median_rate), bisect.bisect_right(values, r.median_rate)
        target = (n + 1) / 2
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_decoded_table_catalog_splits_names(spark, sf01):
    rows = chain.decoded_table_catalog(spark, sf01).collect()
    assert rows
    for r in rows:
        parts = r.table_name.split("_")
        assert (r.contract, r.trace_type, r.trace_name) == (parts[0], parts[1], parts[2])
        assert r.trace_type in ("evt", "call")


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FACT_GRAIN_JOBS = {
    "nav_aum_minute": product.nav_aum_minute,
    "running_exposure": cohorts.running_exposure,
    "daily_wallet_balance": cohorts.daily_wallet_balance,
    "signed_transfer_flows": chain.signed_transfer_flows,
    "wallet_token_balances": chain.wallet_token_balances,
    "daily_active_wallets": chain.daily_active_wallets,
    "hourly_price_fill": market.hourly_price_fill,
    "issuance_daily": issuance.issuance_daily,
    "nav_aum_daily_close": product.nav_aum_daily_close,
    "market_premium": product.market_premium,
    "price_gap_report": market.price_gap_report,
    "holder_pnl": cohorts.holder_pnl,
    "router_attribution": issuance.router_attribution,
    "wallet_holding_periods": cohorts.wallet_holding_periods,
    "daily_active_wallets_approx": chain.daily_active_wallets_approx,
}


@pytest.mark.parametrize("name", sorted(FACT_GRAIN_JOBS))
def test_fact_grain_jobs_gather_only_aggregates(spark, sf001, name):
    """Rows are gathered into one partition only after an aggregate (a global
    minimum, or one row per day for a running-total carry), never raw facts."""
    lines = plan_text(FACT_GRAIN_JOBS[name](spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], "\n".join(lines[i - 2:i + 2])
    plan = "\n".join(lines)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [market.hourly_price_fill, market.pool_price_feed, market.pool_price_feed_all_pools])
def test_filled_hours_are_laid_out_last(spark, sf001, job):
    """Only hours with a price are shuffled, sorted and joined, not the many more hours of the filled series."""
    above, explode, _ = plan_text(job(spark, sf001)).partition("Generate explode(sequence")
    assert explode
    assert not any(step in above for step in ("Exchange", "Sort", "Window", "Join"))


def test_no_python_in_any_batch_plan(spark, sf001):
    jobs = [chain.top_tokens_daily, chain.wallet_first_seen, market.dex_volume_by_project, product.market_premium,
            cohorts.repeat_buyers, product.leveraged_staking_yield, market.trade_dedup]
    for job in jobs:
        plan = plan_text(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_product_filters_reach_the_scan(spark, sf001):
    plan = plan_text(product.nav_aum_minute(spark, sf001))
    scan = [line for line in plan.splitlines() if "token_transfers" in line or "PushedFilters" in line]
    assert any("In(contract_address" in line or "EqualTo(contract_address" in line for line in scan), scan


def test_as_of_bound_and_token_keys_reach_the_scans(spark, sf001):
    nav = plan_text(product.nav_aum_minute(spark, sf001))
    assert any("LessThan(evt_block_time" in line for line in nav.splitlines() if "PushedFilters" in line)
    dex = plan_text(market.dex_trade_volume(spark, sf001))
    # The trade keys touching the token filter the feed before its de-duplication.
    assert "LeftSemi" in dex
    assert any("token_a_address" in line for line in dex.splitlines() if "PushedFilters" in line)


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    plan = plan_text(chain.top_holders_latest(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_nav_at_coarser_grains_reads_the_minute_series(spark, sf001):
    minute = {r.minute: r for r in product.nav_frame(Tables(spark, sf001), grain="minute").collect()}
    assert minute
    hour = product.nav_frame(Tables(spark, sf001), grain="hour").collect()
    starts = sorted(m for m in minute if m.minute == 0)
    assert sorted(r.hour for r in hour) == starts
    for r in hour:
        m = minute[r.hour]
        for c in ("collateral_units", "debt_units", "supply", "aum_usd", "nav_usd", "nav_native"):
            a, b = getattr(r, c), getattr(m, c)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), (r.hour, c)
    last = {}
    for m in minute:
        if m.date() not in last or m > last[m.date()]:
            last[m.date()] = m
    close = product.nav_frame(Tables(spark, sf001), grain="day", close=True).collect()
    assert sorted(r.day for r in close) == sorted(last)
    for r in close:
        m = minute[last[r.day]]
        for c in ("collateral_units", "debt_units", "supply", "aum_native", "nav_usd"):
            a, b = getattr(r, c), getattr(m, c)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), (r.day, c)


def test_router_attribution_adds_up_to_issuance(spark, sf01):
    routed = issuance.router_attribution(spark, sf01)
    share = issuance.exchange_issuance_share(spark, sf01)
    by_route = routed.groupBy("symbol", "day", "evt_type").agg(
        F.sum("amount").alias("total"),
        F.sum(F.when(F.col("route") == "Exchange", F.col("amount")).otherwise(0.0)).alias("exchange"),
        F.sum("share").alias("shares"))
    got = {(r.symbol, r.day, r.evt_type): r for r in by_route.collect()}
    want = {(r.symbol, r.day, r.evt_type): r for r in share.collect()}
    assert got.keys() == want.keys()
    for key, r in want.items():
        assert got[key].total == pytest.approx(r.total_amount, rel=1e-9, abs=1e-9)
        assert got[key].exchange == pytest.approx(r.exchange_amount, rel=1e-9, abs=1e-9)
        if r.total_amount:
            assert got[key].shares == pytest.approx(1.0, rel=1e-9)


def test_active_wallets_sketch_on_a_large_group(spark):
    # Made-up transfers: one token-day with 60,000 distinct senders paying 1,000 receivers,
    # beside a small token-day that is recounted exactly.
    n = 60_000
    big = spark.range(n).select(
        F.lit(b"\x01" * 20).alias("contract_address"),
        F.to_binary(F.lpad(F.hex(F.col("id") + 1), 40, "0"), F.lit("hex")).alias("from_address"),
        F.to_binary(F.lpad(F.hex(F.col("id") % 1000 + n + 1), 40, "0"), F.lit("hex")).alias("to_address"),
        F.lit("2022-05-01 12:00:00").cast("timestamp").alias("evt_block_time"))
    small = spark.range(7).select(
        F.lit(b"\x02" * 20).alias("contract_address"),
        F.to_binary(F.lpad(F.hex(F.col("id") + 1), 40, "0"), F.lit("hex")).alias("from_address"),
        F.lit(bytes(20)).alias("to_address"),
        F.lit("2022-05-01 13:00:00").cast("timestamp").alias("evt_block_time"))
    got = {bytes(r.token): (r.active_approx, r.transfers)
           for r in transfers.daily_active_wallets_approx(big.unionByName(small)).collect()}
    estimate, count = got[b"\x01" * 20]
    assert count == n
    assert abs(estimate - (n + 1000)) / (n + 1000) <= 0.06
    assert got[b"\x02" * 20] == (7, 7)
