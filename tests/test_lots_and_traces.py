"""Tax lots, fund traces and sandwich trades against plain replays."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, deque
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import lots, tracing
from ledgerlens.plans import chain, cohorts, market
from ledgerlens.sources import SCHEMAS, Tables

ZERO = bytes(20)
TOKEN = b"\x0f" * 20
START = dt.datetime(2022, 1, 1)


def utc(time):
    return time if time.tzinfo is None else time.astimezone(dt.timezone.utc).replace(tzinfo=None)


def hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def lots_by_replay(rows, owners, price):
    """Count of (wallet, owner, acquired at and tx, disposed at and tx, units, cost, proceeds), from a queue per holder.

    ``rows`` holds (time, tx, index, from, to, raw value).
    """
    queues, out = {}, Counter()
    holder = lambda w: None if w == ZERO else owners.get(w, w)
    for time, tx, _, sender, receiver, value in sorted(r for r in set(rows) if r[5]):
        if holder(sender) == holder(receiver):
            continue
        if sender != ZERO:
            queue, left, now = queues.setdefault(holder(sender), deque()), value, price(time)
            while left:
                lot = queue[0] if queue else [left, None, None, None]
                units = min(left, lot[0])
                paid = lot[3]
                out[sender, owners.get(sender), lot[1], lot[2], time, tx, float(units) / 1e18,
                    None if paid is None else round(float(units) / 1e18 * paid, 4), None if now is None else round(float(units) / 1e18 * now, 4)] += 1
                left, lot[0] = left - units, lot[0] - units
                if queue and not lot[0]:
                    queue.popleft()
        if receiver != ZERO:
            queues.setdefault(holder(receiver), deque()).append([value, time, tx, price(time)])
    return out


def found_lots(df):
    rows = df.collect()
    for r in rows:
        assert r.gain_usd is None or r.gain_usd == pytest.approx(r.proceeds_usd - r.cost_usd)
    cut = lambda x: None if x is None else round(x, 4)
    some = lambda x: None if x is None else bytes(x)
    return Counter((bytes(r.wallet), r.owner_id, r.acquired_at and utc(r.acquired_at), some(r.acquired_tx), utc(r.disposed_at), bytes(r.disposed_tx),
                    r.units, cut(r.cost_usd), cut(r.proceeds_usd)) for r in rows)


@pytest.mark.parametrize("part, largest", [(100_000, 10**19), (7, 10**19), (100_000, 10**38), (7, 10**38)])
def test_lots_equal_a_replay(spark, monkeypatch, part, largest):
    """Single amounts fit 38 digits; a holder's total may not."""
    monkeypatch.setattr(lots, "PART_LEGS", part)
    rnd = random.Random(part)
    wallets = [ZERO] + [bytes([i]) * 20 for i in range(1, 7)]
    owners = {wallets[1]: 7, wallets[2]: 7, wallets[3]: 8}
    rows = []
    for n in range(500):
        value = rnd.choice([None, 0, 1, 10**17, 3 * 10**17, rnd.randrange(largest)])
        rows.append((START + dt.timedelta(hours=n // 6), bytes([n % 5]) * 32, n, rnd.choice(wallets), rnd.choice(wallets[:5]), value))
    rows += rows[:40]
    table = spark.createDataFrame([(TOKEN, s, r, None if v is None else Decimal(v), t, n, tx, n) for t, tx, n, s, r, v in rows], SCHEMAS["token_transfers"])
    prices = {START + dt.timedelta(hours=h): 50.0 + h for h in range(5, 100)}
    feed = spark.createDataFrame([(h, p) for h, p in prices.items()], "hour timestamp, usd_price double")
    known = spark.createDataFrame(list(owners.items()), SCHEMAS["wallet_owners"])
    got = lots.holder_lots_fifo(table, known, feed, TOKEN, "2022-01-04 05:59:59")
    want = lots_by_replay([r for r in rows if r[0] < START + dt.timedelta(days=3, hours=6)], owners, lambda t: prices.get(hour(t)))
    assert found_lots(got) == want


def test_lots_of_a_whole_table(spark, table_root):
    t = Tables(spark, table_root)
    token = t.products.where("symbol = 'NTVLX2'").first().token_address
    rows = [(utc(r.evt_block_time), bytes(r.evt_tx_hash), r.evt_index, bytes(r.from_address), bytes(r.to_address), int(r.value or 0))
            for r in t.token_transfers.filter(F.col("contract_address") == F.lit(bytes(token))).collect()]
    owners = {bytes(r.wallet_address): r.owner_id for r in t.wallet_owners.collect()}
    prices = {utc(r.hour): r.usd_price for r in market.pool_price_feed(spark, table_root).collect()}
    got, want = found_lots(cohorts.holder_lots_fifo(spark, table_root)), lots_by_replay(rows, owners, lambda time: prices.get(hour(time)))
    unpriced = lambda found: Counter({k[:7]: n for k, n in found.items()})
    assert unpriced(got) == unpriced(want) and sum(got.values()) > 50


def trace_by_search(moves, closed, sources):
    """address -> (time, hops, raw units, ends); ``moves`` holds (order, from, to, value, time)."""
    arrival, hops, traced = {}, {}, set()
    step = 0
    while True:
        step += 1
        new = {m for m in moves - traced if m[1] in sources or m[1] not in closed and m[1] in arrival and arrival[m[1]][0] < m[0]}
        if not new:
            break
        traced |= new
        for order, _, to, _, time in new:
            arrival[to] = min(arrival.get(to, (order, time)), (order, time))
            hops.setdefault(to, step)
    return {a: (arrival[a][1], hops[a], sum(m[3] for m in traced if m[2] == a) / 10**18, a in closed) for a in arrival if a not in sources}


def found_trace(df):
    return {bytes(r.address): (utc(r.reached_at), r.hops, pytest.approx(r.units), r.trail_ends) for r in df.collect()}


def test_trace_equals_a_search(spark):
    rnd = random.Random(3)
    wallets = [bytes([i]) * 20 for i in range(60)]
    moves = set()
    for n in range(300):
        moves.add(((n // 3, n % 2), rnd.choice(wallets), rnd.choice(wallets), 10**18 * rnd.randrange(1, 5), START + dt.timedelta(minutes=n // 3)))
    rows = [(TOKEN, s, r, Decimal(v), t, block, b"h" * 32, index) for (block, index), s, r, v, t in moves] * 2
    rows.append((TOKEN, wallets[1], wallets[2], None, START, 0, b"h" * 32, 9))
    labels = [(w, "cex", None, None) for w in wallets[1:9]] * 2
    sources = wallets[8:11]
    got = tracing.fund_trace(spark.createDataFrame(rows, SCHEMAS["token_transfers"]), spark.createDataFrame(labels, SCHEMAS["address_labels"]),
                             spark.createDataFrame([(s,) for s in sources], "address binary"))
    want = trace_by_search(moves, {ZERO, *wallets[1:9]}, set(sources))
    assert found_trace(got) == want and max(h for _, h, _, _ in want.values()) > 3


def test_trace_of_a_whole_table(spark, table_root):
    t = Tables(spark, table_root)
    token = t.products.where("symbol = 'NTVLX2'").first().token_address
    labels = [(bytes(r.address), r.label_type.strip().lower()) for r in t.address_labels.collect()]
    moves = {((r.evt_block_number, r.evt_index), bytes(r.from_address), bytes(r.to_address), int(r.value), utc(r.evt_block_time), bytes(r.evt_tx_hash))
             for r in t.token_transfers.filter(F.col("contract_address") == F.lit(bytes(token))).collect() if r.value}
    want = trace_by_search({m[:5] for m in moves}, {ZERO} | {a for a, _ in labels}, {a for a, kind in labels if kind == "mev bot"})
    assert found_trace(chain.fund_trace(spark, table_root)) == want
