"""Average-cost results by a plain replay of all transfers, and the daily dashboard against its sources."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerlens.operators.performance import holder_pnl_average_cost, product_risk_return
from ledgerlens.plans import chain, cohorts, market, product
from ledgerlens.sources import SCHEMAS, Tables

ZERO = bytes(20)
TOKEN = b"\x0f" * 20
START = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
FEED = "hour timestamp, usd_price double"


def replay(transfers, owners, price_of, end_price):
    """All wallets at once, in exact fractions; transfers are (from, to, value, time, block, hash, index)."""
    units, cost, gain, unpriced = {}, {}, {}, set()
    owner = lambda w: owners.get(w, w)
    for time, _, _, sender, receiver, value in sorted({(t[3], t[5], t[6], t[0], t[1], t[2]) for t in transfers if t[2] and t[0] != t[1]}):
        price = price_of(time)
        real = [w for w in (sender, receiver) if w != ZERO]
        for w in real:
            units.setdefault(w, 0), cost.setdefault(w, Fraction(0)), gain.setdefault(w, Fraction(0))
        if price is None:
            unpriced |= {owner(w) for w in real}
            price = 0
        price = Fraction(price)
        lots = [(value, price)]
        if sender != ZERO:
            held = min(value, units[sender])
            units[sender] -= held
            if receiver != ZERO and owner(sender) == owner(receiver):
                lots = [(held, cost[sender]), (value - held, price)]
            else:
                gain[sender] += held * (price - cost[sender]) / 10**18
        if receiver != ZERO:
            for n, at in lots:
                if n:
                    cost[receiver] = (units[receiver] * cost[receiver] + n * at) / (units[receiver] + n)
                    units[receiver] += n
    out = {}
    for w, n in units.items():
        if owner(w) in unpriced:
            out[w] = (n / 10**18, None, None, None)
        elif not n:
            out[w] = (0.0, None, float(gain[w]), 0.0)
        else:
            left = None if end_price is None else float(n * (Fraction(end_price) - cost[w]) / 10**18)
            out[w] = (n / 10**18, float(cost[w]), float(gain[w]), left)
    return out


def table(spark, rows):
    return spark.createDataFrame([r[:3] + (None if r[3] is None else Decimal(r[3]),) + r[4:] for r in rows], SCHEMAS["token_transfers"])


def same(got, want) -> bool:
    """Equal but for rounding, NULL only where NULL is expected."""
    return all(g is w if g is None or w is None else g == pytest.approx(w, rel=1e-6, abs=1e-6) for g, w in zip(got, want, strict=True))


def check(rows, want):
    got = {bytes(r.wallet): tuple(r)[1:] for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for wallet, values in want.items():
        assert same(got[wallet], values), (wallet.hex(), got[wallet], values)


@pytest.mark.parametrize("first_priced_hour", [0, 6])
def test_average_cost_equals_a_replay(spark, first_priced_hour):
    rnd = random.Random(first_priced_hour)
    wallets = [ZERO] + [bytes([i]) * 20 for i in range(1, 9)]
    owners = {wallets[1]: 7, wallets[2]: 7, wallets[3]: 7, wallets[4]: 8}
    prices = {h: rnd.uniform(50, 150) if h >= first_priced_hour else None for h in range(48)}
    rows = []
    for n in range(400):
        sender, receiver = rnd.choice(wallets), rnd.choice(wallets if n > 40 else wallets[:7])
        value = rnd.choice([None, 0, 10**17, rnd.randrange(10**19)])
        # The last two wallets move only once prices exist.
        hour = rnd.randrange(12, 48) if {sender, receiver} & set(wallets[7:]) else rnd.randrange(48)
        rows.append((TOKEN, sender, receiver, value, START + dt.timedelta(hours=hour), n, bytes([n % 5]) * 32, n))
    rows += rows[:30]
    transfers = table(spark, rows)
    known = spark.createDataFrame(list(owners.items()), SCHEMAS["wallet_owners"])
    feed = spark.createDataFrame([(START + dt.timedelta(hours=h), p) for h, p in prices.items()], FEED)
    got = holder_pnl_average_cost(transfers, known, feed, TOKEN, "2022-01-02 23:59:59").collect()
    want = replay([r[1:] for r in rows], owners, lambda t: prices[int((t - START).total_seconds() // 3600)], prices[47])
    check(got, want)


def test_a_sale_beyond_the_holding_and_a_move_between_own_wallets(spark):
    a, b, c = (bytes([i]) * 20 for i in (1, 2, 3))
    one = 10**18
    moves = [(ZERO, a, 2 * one), (a, b, 3 * one), (b, c, one)]  # at 10, 20 and 40 USD; a and b have one owner
    rows = [(TOKEN, s, r, v, START + dt.timedelta(hours=h), h, bytes(32), h) for h, (s, r, v) in enumerate(moves)]
    feed = spark.createDataFrame([(START + dt.timedelta(hours=h), p) for h, p in enumerate([10.0, 20.0, 40.0])], FEED)
    got = holder_pnl_average_cost(table(spark, rows),
                                  spark.createDataFrame([(a, 1), (b, 1)], SCHEMAS["wallet_owners"]), feed, TOKEN, "2022-01-01 02:30:00")
    # b holds two units that cost 10 and one that cost 20.
    mean = 40 / 3
    check(got.collect(), {a: (0.0, None, 0.0, 0.0), b: (2.0, mean, 40 - mean, 2 * (40 - mean)), c: (1.0, 40.0, 0.0, 0.0)})


def test_average_cost_of_a_whole_table(spark, table_root):
    t = Tables(spark, table_root)
    token = t.products.where("symbol = 'NTVLX2'").first().token_address
    utc = lambda time: time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    rows = [(bytes(r.from_address), bytes(r.to_address), int(r.value or 0), utc(r.evt_block_time), 0, bytes(r.evt_tx_hash), r.evt_index)
            for r in t.token_transfers.collect() if r.contract_address == token]
    owners = {bytes(r.wallet_address): r.owner_id for r in t.wallet_owners.collect()}
    prices = {utc(r.hour): r.usd_price for r in market.pool_price_feed(spark, table_root).collect()}
    want = replay(rows, owners, lambda time: prices.get(time.replace(minute=0, second=0, microsecond=0)),
                  prices[dt.datetime(2022, 12, 31, 23)])
    check(cohorts.holder_pnl_average_cost(spark, table_root).collect(), want)


def test_return_and_fall_over_missing_days(spark):
    tokens = spark.createDataFrame([("UP", "", "", "", "", TOKEN, 18), ("NEW", "", "", "", "", b"\x0e" * 20, 18)], SCHEMAS["products"])
    ticks = [("UP", TOKEN, 0, 0, 100.0), ("UP", TOKEN, 1, 5, 80.0), ("UP", TOKEN, 1, 9, 50.0), ("UP", TOKEN, 1, 9, 70.0),
             ("UP", TOKEN, 1, 20, 0.0), ("UP", TOKEN, 3, 0, 120.0), ("NTV", None, 0, 0, 10.0), ("NTV", None, 2, 0, 11.0),
             ("NEW", b"\x0e" * 20, 2, 0, 1.0)]
    prices = spark.createDataFrame([(s, a, 18, START + dt.timedelta(days=d, minutes=m), p) for s, a, d, m, p in ticks], SCHEMAS["minute_prices"])
    got = {r.symbol: r for r in product_risk_return(tokens, prices, "2022-01-04", [3]).collect()}
    assert (got["UP"].total_return, got["UP"].native_return, got["UP"].max_drawdown) == pytest.approx((0.2, 0.1, 0.4))
    assert tuple(got["NEW"])[2:] == (None, pytest.approx(0.1), None, None)


def test_dashboard_shows_each_source_and_reruns_alike(spark, table_root):
    def by_day(frame, *columns):
        return {r[0]: tuple(r)[1:] for r in frame.select("day", *columns).collect()}

    board = product.product_dashboard_daily(spark, table_root)
    first = by_day(board, *board.columns[1:])
    assert len(first) == board.count()
    again = by_day(product.product_dashboard_daily(spark, table_root), *board.columns[1:])
    assert set(again) == set(first)
    for names, source in {
        ("supply", "aum_usd", "nav_usd"): by_day(product.nav_aum_daily_close(spark, table_root), "supply", "aum_usd", "nav_usd"),
        ("holders",): by_day(chain.daily_holders(spark, table_root), "holders"),
        ("issued_usd", "redeemed_usd"): by_day(product.mint_redeem_volume_usd(spark, table_root), "issued_usd", "redeemed_usd"),
        ("volume_usd",): by_day(market.dex_trade_volume(spark, table_root), "volume_usd"),
        ("revenue_usd",): by_day(product.streaming_fee_revenue(spark, table_root), "revenue"),
        ("leverage", "product_yield"): by_day(product.leveraged_staking_yield(spark, table_root), "leverage", "product_yield"),
        ("incentivised_units", "other_units"): by_day(product.incentivised_liquidity(spark, table_root), "incentivised", "other"),
        ("market_price_usd", "premium"): {
            r.hour.date(): (r.market_price_usd, r.premium)
            for r in product.market_premium(spark, table_root).selectExpr("hour", "market_price_usd", "premium").collect() if r.hour.hour == 23},
    }.items():
        at = [board.columns.index(n) - 1 for n in names]
        for day, values in again.items():
            assert same([values[i] for i in at], source.get(day, (None,) * len(names))), (day, names)
