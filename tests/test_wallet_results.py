"""Per-wallet results (mark-to-market PnL, holding periods) on small hand-made rows, checked by brute force."""

from __future__ import annotations

import datetime as dt
import random
import inspect
import shutil

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.wallets import holder_pnl, wallet_cohorts, wallet_holding_periods
from ledgerlens.plans import cohorts
from ledgerlens.sources import Tables

MOVES = "address binary, evt_block_minute timestamp, amount double, type string, evt_tx_hash binary"
FEED = "hour timestamp, usd_price double"


def brute_force(moves, feed, as_of):
    price = dict(feed)
    out = {}
    for address, minute, amount, _, _ in moves:
        p = price.get(minute.replace(minute=0, second=0))
        w = out.setdefault(address, {"units": 0.0, "recv": 0.0, "sent": 0.0, "cost": 0.0, "proc": 0.0,
                                     "moves": 0, "unpriced": 0})
        w["units"] += amount
        w["recv"] += max(amount, 0.0)
        w["sent"] += max(-amount, 0.0)
        w["moves"] += 1
        if p is None:
            w["unpriced"] += 1
        else:
            w["cost"] += max(amount, 0.0) * p
            w["proc"] += max(-amount, 0.0) * p
    end = price.get(as_of)
    for w in out.values():
        w["value"] = None if end is None else w["units"] * end
        if w["unpriced"]:
            w["cost"] = w["proc"] = None
        w["pnl"] = None if None in (w["value"], w["cost"], w["proc"]) else w["value"] + w["proc"] - w["cost"]
    return out


def ledger(seed: int = 3):
    rnd = random.Random(seed)
    start = dt.datetime(2022, 1, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(48)]
    # Hour 5 has no usable price; the rest are priced.
    feed = [(h, None if i == 5 else round(rnd.uniform(50, 150), 2)) for i, h in enumerate(hours)]
    wallets = [bytes([i]) * 20 for i in range(6)]
    moves = []
    for _ in range(300):
        minute = start + dt.timedelta(minutes=rnd.randrange(48 * 60))
        a, b = rnd.sample(wallets[:5], 2)
        units = round(rnd.uniform(0, 10), 4)
        moves += [(a, minute, -units, "transfer", b"t"), (b, minute, units, "transfer", b"t")]
    # A wallet that only sends, and a zero movement.
    moves += [(wallets[5], start + dt.timedelta(hours=3), -2.5, "transfer", b"x"),
              (wallets[5], start + dt.timedelta(hours=7), 0.0, "transfer", b"y")]
    return moves, feed, hours


@pytest.mark.parametrize("as_of_index, priced_end", [(47, True), (5, False)])
def test_holder_pnl_equals_brute_force(spark, as_of_index, priced_end):
    moves, feed, hours = ledger()
    as_of = hours[as_of_index]
    got = {bytes(r.address): r for r in holder_pnl(spark.createDataFrame(moves, MOVES),
                                                   spark.createDataFrame(feed, FEED),
                                                   as_of.isoformat(sep=" ")).collect()}
    want = brute_force(moves, feed, as_of)
    assert got.keys() == want.keys()
    approx = lambda x: None if x is None else pytest.approx(x, rel=1e-9, abs=1e-9)
    for address, w in want.items():
        r = got[address]
        assert (r.moves, r.unpriced_moves) == (w["moves"], w["unpriced"])
        assert r.units == approx(w["units"]) and r.received_units == approx(w["recv"])
        assert r.sent_units == approx(w["sent"])
        for col, key in (("cost_usd", "cost"), ("proceeds_usd", "proc"), ("value_usd", "value"), ("pnl_usd", "pnl")):
            assert getattr(r, col) == approx(w[key]), (address, col)
    assert any(w["unpriced"] for w in want.values())
    assert all((r.value_usd is None) != priced_end for r in got.values())


EXPOSURE = "address binary, dt timestamp, amount double, running_exposure double"


def test_holding_periods_equal_brute_force(spark):
    day = dt.date(2022, 3, 1)
    series = {
        b"a": [0.0, 5.0, 5.0, 0.005, 0.0, 3.0],   # holds, exits, comes back
        b"b": [-1.0, -1.0, -2.0],                 # never holds
        b"c": [0.5, 0.5, 0.25],                   # still holding
        b"d": [0.01],                             # exactly the floor: not holding
        b"e": [7.0],                              # bought once, holding
        b"f": [0.0, 0.0, -1.0, 2.0],              # first moved before the first day
    }
    series = {a: vs + vs[-1:] * (6 - len(vs)) for a, vs in series.items()}
    moves = [(b"f", dt.datetime(2022, 2, 20), 9.0, 9.0)]
    for a, vs in series.items():
        for i, (old, new) in enumerate(zip([0.0, *vs], vs)):
            if new != old or i == 0 and a != b"f":
                moves.append((a, dt.datetime(2022, 3, 1 + i, 12), new - old, new))
    exposure = spark.createDataFrame(moves, EXPOSURE)
    got = {bytes(r.address): r for r in
           wallet_holding_periods(exposure, wallet_cohorts(exposure), "2022-03-01", "2022-03-06").collect()}
    assert set(got) == set(series)
    for a, vs in series.items():
        held = [v > 0.01 for v in vs]
        first = next((i for i, h in enumerate(held) if h), None)
        exit_ = None if first is None else next((i for i in range(first + 1, len(vs)) if not held[i]), None)
        days = 0 if first is None else (exit_ - first if exit_ is not None else len(vs) - first)
        r = got[a]
        assert r.start_dt == day
        assert r.first_held_dt == (None if first is None else day + dt.timedelta(days=first))
        assert r.exit_dt == (None if exit_ is None else day + dt.timedelta(days=exit_))
        assert (r.days_held, r.still_holding) == (days, held[-1])
        assert r.peak_amount == pytest.approx(max(vs))


def test_a_correction_of_the_rules_gives_a_new_grid(spark, sf001, monkeypatch):
    tables = Tables(spark, sf001)
    first = cohorts.kept_grid(tables)
    assert cohorts.kept_grid(tables).inputFiles() == first.inputFiles()
    corrected = inspect.getsource(cohorts.wallets).replace("0.01", "0.02")
    monkeypatch.setattr(cohorts.inspect, "getsource", lambda module: corrected if module is cohorts.wallets else "")
    later = cohorts.kept_grid(tables)
    assert set(later.inputFiles()).isdisjoint(first.inputFiles())
    assert later.count() == first.count()


def test_grid_is_shared_until_a_source_changes(spark, sf001, scratch_dir):
    for name in cohorts.GRID_SOURCES:
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    tables = Tables(spark, scratch_dir)
    first = cohorts.kept_grid(tables)
    assert cohorts.kept_grid(tables).inputFiles() == first.inputFiles()
    rows = lambda grid: {(r.address, r.dt): round(r.running_amount, 6) for r in grid.collect()}
    assert rows(first) == rows(cohorts.daily_wallet_balance(spark, scratch_dir))
    transfers = pq.read_table(f"{sf001}/token_transfers.parquet")
    pq.write_table(transfers.slice(0, len(transfers) // 4), f"{scratch_dir}/token_transfers.parquet")
    later = cohorts.kept_grid(Tables(spark, scratch_dir))
    assert set(later.inputFiles()).isdisjoint(first.inputFiles())
    assert later.count() < first.count()
