"""Small made-up tables with the rows that each job must return, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions.lookups import priced_token_address
from ledgerlens.operators.balances import leverage_ratio_daily
from ledgerlens.operators.issuance import issuance_events
from ledgerlens.operators.liquidity import incentivised_liquidity
from ledgerlens.operators.nav import nav_aum
from ledgerlens.sources import SCHEMAS

ZERO = bytes(20)
PRODUCT, COLLATERAL, DEBT, ALICE, BOB, OTHER = (bytes([n]) * 20 for n in range(1, 7))
ONE = 10**18


def at(day: int = 1, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2022, 1, day, 0, minute, second, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def transfer(token, sender, receiver, units, time, index=0):
    return token, sender, receiver, None if units is None else Decimal(units * ONE), time, 1, b"\x01" * 32, index


def returned(frame) -> list[tuple]:
    """Rows in order of their first column."""
    return [tuple(r) for r in frame.orderBy(frame.columns[0]).collect()]


def test_value_per_unit_by_minute(spark):
    moves = [transfer(COLLATERAL, ALICE, PRODUCT, 10, at(second=10)),
             transfer(COLLATERAL, BOB, PRODUCT, 10, at(second=40), 1),  # same minute, direction and value: counts once
             transfer(COLLATERAL, PRODUCT, ALICE, 4, at(minute=1)), transfer(DEBT, ALICE, PRODUCT, 2, at(minute=1)),
             transfer(COLLATERAL, ALICE, PRODUCT, None, at(minute=2)), transfer(OTHER, ALICE, PRODUCT, 9, at(minute=2)),
             transfer(COLLATERAL, ALICE, PRODUCT, 7, at(minute=4))]  # after the last minute
    events = spark.createDataFrame(
        [("IDX", at(minute=1, second=30), "Issue", 2.0), ("IDX", at(minute=3), "Redeem", 1.0), ("ELSE", at(), "Issue", 5.0)],
        "symbol string, evt_block_time timestamp, evt_type string, amount double")
    prices = table(spark, "minute_prices", [
        ("C", COLLATERAL, 18, at(), 100.0), ("C", COLLATERAL, 18, at(minute=1), None), ("C", COLLATERAL, 18, at(minute=2), 110.0),
        ("C", COLLATERAL, 18, at(minute=2), 130.0), ("D", DEBT, 18, at(minute=1), 1.0), ("NTV", None, 18, at(minute=2), 20.0)])
    got = nav_aum(table(spark, "token_transfers", moves), events, prices, PRODUCT, "IDX", COLLATERAL, DEBT, "2022-01-01 00:03:00")
    rows = returned(got)
    assert [r[0].minute for r in rows] == [0, 1, 2, 3]
    assert [r[1:] for r in rows] == [
        (10.0, 0.0, 0.0, None, None, None, None),
        (6.0, 2.0, 2.0, 598.0, None, 299.0, None),
        (6.0, 2.0, 2.0, 718.0, pytest.approx(35.9), 359.0, pytest.approx(17.95)),
        (6.0, 2.0, 1.0, 718.0, pytest.approx(35.9), 718.0, pytest.approx(35.9))]


def test_issue_and_redeem_events(spark):
    products = table(spark, "products", [("LEV", "", "", "Debt", "", PRODUCT, 18), ("IDX", "", "", "Standard", "", OTHER, 18)])
    routed, direct = b"\x0a" * 32, b"\x0b" * 32

    def log(index, tx, module, direction, token, units):
        return at(), tx, index, BOB, module, direction, token, ALICE, Decimal(units * ONE)

    logs = [log(1, direct, "debt", "issue", PRODUCT, 2), log(1, direct, "debt", "issue", PRODUCT, 2),  # delivered twice
            log(2, direct, "basic", "redeem", OTHER, 0),
            log(3, direct, "basic", "issue", PRODUCT, 1),  # module of another issuance model
            log(4, direct, "debt_v2", "issue", DEBT, 1),  # no product
            log(5, routed, "debt_v2", "redeem", PRODUCT, 3), log(6, routed, "debt", "issue", PRODUCT, 4)]
    routers = [(at(), routed, n, BOB, "redeem", PRODUCT) for n in (7, 8)]
    got = issuance_events(table(spark, "issuance_logs", logs), products, table(spark, "router_logs", routers))
    assert sorted(tuple(r) for r in got.select("evt_index", "symbol", "contract_use_type", "evt_type", "amount").collect()) == [
        (1, "LEV", "Standard", "Issue", 2.0), (2, "IDX", "Standard", "Redeem", 0.0),
        (5, "LEV", "Exchange", "Redeem", 3.0), (6, "LEV", "Standard", "Issue", 4.0)]


def test_staked_share_of_a_pool(spark):
    lp, staking, pool = COLLATERAL, DEBT, OTHER
    minted = transfer(lp, ZERO, ALICE, 10, at(1))
    moves = [minted, minted, transfer(lp, ALICE, staking, 4, at(1)), transfer(lp, staking, ALICE, 1, at(3)),
             transfer(lp, ALICE, ZERO, 10, at(4)), transfer(PRODUCT, ZERO, ALICE, 99, at(1))]
    balances = [(at(day), pool, PRODUCT, None, amount) for day, amount in [(1, 100.0), (1, 100.0), (3, 50.0), (3, 30.0), (4, 8.0)]]
    got = incentivised_liquidity(table(spark, "token_transfers", moves), table(spark, "balances_daily", balances), lp, staking, pool,
                                 PRODUCT, "2022-01-04")
    near = pytest.approx
    assert [r[1:] for r in returned(got)] == [
        (10.0, 4.0, 10.0, 4.0, near(0.4), 100.0, near(40.0), near(60.0)),
        (0.0, 0.0, 10.0, 4.0, near(0.4), None, None, None),
        (0.0, -1.0, 10.0, 3.0, near(0.3), 80.0, near(24.0), near(56.0)),
        (-10.0, 0.0, 0.0, 3.0, None, 8.0, None, None)]


def test_leverage_of_a_wallet(spark):
    rows = [(1, COLLATERAL, 10.0), (1, COLLATERAL, 10.0), (1, DEBT, 5.0), (2, COLLATERAL, 10.0), (3, COLLATERAL, 3.0),
            (3, COLLATERAL, 2.0), (3, DEBT, 5.0)]
    balances = [(at(day), PRODUCT, token, None, amount) for day, token, amount in rows] + [(at(2), ALICE, DEBT, None, 1.0)]
    got = leverage_ratio_daily(table(spark, "balances_daily", balances), PRODUCT, COLLATERAL, DEBT)
    assert returned(got) == [(dt.date(2022, 1, 1), 10.0, 5.0, 2.0), (dt.date(2022, 1, 3), 5.0, 5.0, None)]


def test_address_of_a_priced_symbol(spark):
    rows = [("D", OTHER, 18, at(), 1.0), ("D", DEBT, 18, at(), 1.0), ("D", None, 18, at(), 1.0), ("D", None, 18, at(), 2.0)]
    assert priced_token_address(table(spark, "minute_prices", rows), "D") == DEBT  # a tie goes to the smallest
    assert priced_token_address(table(spark, "minute_prices", rows + [rows[0]]), "D") == OTHER
