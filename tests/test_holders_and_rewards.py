"""Holders behind wallets, payouts to stakers and the parts of a value's change, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import liquidity, performance
from ledgerlens.plans import product
from ledgerlens.sources import SCHEMAS

ZERO, TOKEN, STAKING = bytes(20), b"\x0f" * 20, b"\x0e" * 20
LABELS = "address binary, label_type string"
OWNERS = "wallet_address binary, owner_id long"


def wallet(number):
    return number.to_bytes(20, "big")


def transfer_rows(spark, moves):
    """Transfers from (sender, receiver, value, time)."""
    rows = [(TOKEN, s, r, None if v is None else Decimal(v), t, k, wallet(k), k) for k, (s, r, v, t) in enumerate(moves)]
    names = ["contract_address", "from_address", "to_address", "value", "evt_block_time", "evt_block_number", "evt_tx_hash", "evt_index"]
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["token_transfers"]}
    return spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names))


def test_rewards_by_amount_and_time(spark):
    unit = 10 ** 18
    moves = [(wallet(1), STAKING, 2 * unit, dt.datetime(2022, 1, 11)), (STAKING, wallet(1), unit, dt.datetime(2022, 1, 21, 12)),
             (wallet(2), STAKING, unit, dt.datetime(2022, 1, 31)), (wallet(2), STAKING, unit, dt.datetime(2022, 1, 31)),
             (STAKING, wallet(1), unit, dt.datetime(2022, 3, 1)), (STAKING, wallet(3), unit, dt.datetime(2022, 2, 1)),
             (ZERO, STAKING, unit, dt.datetime(2022, 1, 1)), (STAKING, STAKING, unit, dt.datetime(2022, 1, 1)),
             (wallet(4), STAKING, unit, dt.datetime(2022, 3, 3))]
    found = liquidity.liquidity_rewards(transfer_rows(spark, moves), TOKEN, STAKING, "2022-03-02", 100).collect()
    days = {(r.month.month, r.wallet): r.stake_days for r in found}
    assert days == pytest.approx({(1, wallet(1)): 21 + 10.5, (1, wallet(2)): 2, (2, wallet(1)): 28, (2, wallet(2)): 56, (3, wallet(2)): 4})
    for month in (1, 2, 3):
        assert sum(r.reward for r in found if r.month.month == month) == pytest.approx(100)


def test_rerun_replaces_payouts(spark, sf001, scratch_dir):
    for name in ("token_transfers", "address_labels"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    rows = lambda: sorted((r.month, bytes(r.wallet), round(r.reward, 6)) for r in product.liquidity_rewards_payout(spark, scratch_dir).collect())
    first = rows()
    assert first and rows() == first
    transfers = pq.read_table(f"{sf001}/token_transfers.parquet")
    pq.write_table(transfers.slice(0, 0), f"{scratch_dir}/token_transfers.parquet")
    spark.catalog.clearCache()
    assert rows() == []


def test_parts_of_a_value_change(spark):
    a, b, day = wallet(1), wallet(2), lambda d: dt.datetime(2022, 1, d)
    positions = [(day(30), TOKEN, a, "A", 2.0), (day(31), TOKEN, a, "A", None),  # a day without a complete value is passed over
                 (dt.datetime(2022, 2, 1), TOKEN, a, "A", 3.0), (dt.datetime(2022, 2, 1), TOKEN, b, "B", -1.0),
                 (dt.datetime(2022, 2, 3), TOKEN, b, "B", -1.0)]
    prices = [("A", a, 18, day(29), 10.0), ("A", a, 18, dt.datetime(2022, 2, 1), 12.0), ("B", b, 18, dt.datetime(2022, 2, 1), 5.0),
              ("B", b, 18, dt.datetime(2022, 2, 3), 6.0)]
    found = performance.nav_attribution_monthly(
        spark.createDataFrame(positions, "day timestamp, set_address binary, component_address binary, component_symbol string, real_units double"),
        spark.createDataFrame(prices, "symbol string, contract_address binary, decimals int, minute timestamp, price double")).collect()
    assert {(bytes(r.component_address), r.month.month): (r.price_effect_usd, r.units_effect_usd) for r in found} == {
        (a, 2): (2 * 2.0 + 3 * 0.0, 12.0 - 36.0), (b, 2): (-1.0, -5.0)}
