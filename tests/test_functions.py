"""Building blocks on small hand-made rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.timeseries import (
    as_of_lookup,
    ceil_bucket,
    cumulative_as_of,
    running_total,
    spine,
    spine_state,
)
from ledgerlens.functions.units import exact_running_sum, exact_sum, scale
from ledgerlens.operators.prices import fill_gaps, pool_price_feed_all_pools
from ledgerlens.operators.wallets import exposure_bucket, trim_to_mature_days
from ledgerlens.sources.schemas import POOL_LOGS


def minute_series(seed: int = 7, keys: int = 3, rows: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2022, 1, 1)
    out = set()
    while len(out) < rows:
        k = rnd.randrange(keys)
        ts = start + dt.timedelta(minutes=rnd.randrange(5 * 1440))
        out.add((k, ts))
    # Some values NULL to exercise fills; sums skip them.
    return [(k, ts, None if rnd.random() < 0.3 else round(rnd.uniform(-5, 5), 3)) for k, ts in sorted(out)]


def test_two_level_running_total_equals_brute_force(spark):
    data = minute_series()
    df = spark.createDataFrame(data, "k int, ts timestamp, v double")
    got = {(r.k, r.ts): r.v_running for r in running_total(df, ["k"], "ts", ["v"], by_day=True).collect()}
    for k, ts, _ in data:
        want = sum(v for kk, t, v in data if kk == k and t <= ts and v is not None)
        assert abs(got[(k, ts)] - want) < 1e-9


def test_gap_filling_equals_brute_force(spark):
    rnd = random.Random(5)
    start, hour = dt.datetime(2022, 1, 1), dt.timedelta(hours=1)
    end = start + 60 * hour
    # Some facts lie after the end, some values are NULL, and one key is NULL.
    times = [(k, start + h * hour) for k in (None, 1, 2) for h in sorted(rnd.sample(range(3, 80), 15))]
    facts = [(k, t, *(None if rnd.random() < 0.4 else rnd.randrange(100) for _ in range(2))) for k, t in times]
    facts += [(3, end, None, 1), (4, end + hour, 1, 1)]
    # A fact without a time is older than all others; alone it starts no series.
    facts += [(1, None, 7, 8), (3, None, 9, 9), (5, None, 1, 1)]
    want = {}
    for key in {f[0] for f in facts}:
        own = sorted((f for f in facts if f[0] == key), key=lambda f: f[1] or dt.datetime.min)
        timed = [f[1] for f in own if f[1]]
        at = min(timed, default=end + hour)
        while at <= end:
            past = [f for f in own if f[1] is None or f[1] <= at]
            latest = [next((f[i] for f in reversed(past) if f[i] is not None), None) for i in (2, 3)]
            want[key, at] = (*latest, at not in timed)
            at += hour
    df = spark.createDataFrame(facts, "k int, ts timestamp, a int, b int")
    got = fill_gaps(df, ["k"], "ts", ["a", "b"], F.lit(end), "hour").collect()
    assert len(got) == len(want)
    assert {(r.k, r.ts): (r.a, r.b, r.filled) for r in got} == want


def test_pool_feed_counts_the_swaps_of_each_hour(spark):
    def swap(pool, hour, index, amount0, amount1):
        amounts = [None if a is None else Decimal(a) for a in (amount0, amount1, None)]
        return pool, "swap", dt.datetime(2022, 1, 1, hour, 30), b"t", index, b"s", *amounts

    a, b = b"a" * 20, b"b" * 20
    rows = [swap(a, 1, 1, 2, -4), swap(a, 1, 1, 2, -4), swap(a, 1, 2, -1, 4),  # one comes twice
            swap(a, 3, 3, 0, 5), swap(a, 4, 4, 1, None), swap(a, 6, 5, 1, 1),  # no ratio at 3 and 4; 6 is after the end
            swap(None, 4, 6, 1, 3), swap(b, 7, 7, 1, 1)]
    feed = pool_price_feed_all_pools(spark.createDataFrame(rows, POOL_LOGS), "2022-01-01 05:00:00").collect()
    got = sorted((bytes(r.pool or b""), r.hour.hour, r.ratio_mean, r.swaps, r.filled) for r in feed)
    assert got == [(b"", 4, 3.0, 0, False), (b"", 5, 3.0, 0, True),  # swaps without a pool are not counted
                   (a, 1, 3.0, 2, False), (a, 2, 3.0, 0, True), (a, 3, 3.0, 0, True), (a, 4, 3.0, 1, False), (a, 5, 3.0, 0, True)]


def test_spine_state_equals_brute_force(spark):
    rnd = random.Random(31)
    start = dt.datetime(2022, 1, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(0, 24 * 4, 3)]
    grid = [(k, h) for k in (1, 2) for h in hours]
    facts, seen = [], set()
    while len(facts) < 120:
        k, h = rnd.choice((1, 2)), rnd.choice(hours)
        t = h - dt.timedelta(minutes=rnd.randrange(180))
        if (k, h, t) in seen:  # one fact per minute of a bucket, as the tie column promises
            continue
        seen.add((k, h, t))
        # Made-up flows and prices; some prices NULL, several per bucket.
        facts.append((k, h, round(rnd.uniform(-3, 3), 3), None if rnd.random() < 0.3 else round(rnd.uniform(1, 2), 4), t))
    g = spark.createDataFrame(grid, "k int, b timestamp")
    f = spark.createDataFrame(facts, "k int, b timestamp, v double, p double, t timestamp")
    got = {(r.k, r.b): (r.total, r.p) for r in spine_state(g, f, ["k"], "b", ["v"], ["total"], ["p"], "t").collect()}
    assert len(got) == len(grid)
    for k, h in grid:
        mine = [x for x in facts if x[0] == k and x[1] <= h]
        priced = sorted((x[1], x[4], x[3]) for x in mine if x[3] is not None)
        total, p = got[(k, h)]
        assert abs(total - sum(x[2] for x in mine)) < 1e-9
        assert p == (priced[-1][2] if priced else None)


def test_ceil_bucket_maps_to_next_start_unless_on_a_start(spark):
    rows = [(dt.datetime(2022, 1, 1, 10, 0),), (dt.datetime(2022, 1, 1, 10, 1),),
            (dt.datetime(2022, 1, 1, 23, 59, 30),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r.h for r in df.select(ceil_bucket("ts", "hour").alias("h")).collect()]
    assert got == [dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 1, 11), dt.datetime(2022, 1, 2, 0), None]


def test_exact_sums_turn_null_on_overflow(spark):
    big = Decimal(9 * 10 ** 37)
    df = spark.createDataFrame([(1, big), (1, big), (2, Decimal(5)), (2, Decimal(6))], "k int, v decimal(38,0)")
    sums = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert sums == {1: None, 2: Decimal(11)}
    days = spark.createDataFrame([(1, 1, big), (1, 2, big), (1, 3, Decimal(1)), (2, 1, Decimal(3))],
                                 "k int, d int, v decimal(38,0)")
    run = running_total(days, ["k"], "d", ["v"], ["r"], exact=True)
    got = {(r.k, r.d): r.r for r in run.collect()}
    assert got == {(1, 1): big, (1, 2): None, (1, 3): None, (2, 1): Decimal(3)}
    from pyspark.sql import Window
    w = Window.partitionBy("k").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    assert {r.d: r.x for r in days.filter("k = 1").select("d", exact_running_sum("v", w).alias("x")).collect()} == \
        {1: big, 2: None, 3: None}


def test_scale_handles_huge_values(spark):
    df = spark.createDataFrame([(Decimal(10 ** 37),)], "v decimal(38,0)")
    assert df.select(scale("v", 18).alias("x")).first().x == 1e19


def test_spine_skips_keys_after_end(spark):
    starts = spark.createDataFrame([("a", dt.date(2022, 12, 30)), ("b", dt.date(2023, 1, 5))], "k string, s date")
    rows = spine(starts, ["k"], "s", F.lit("2022-12-31").cast("date")).collect()
    assert sorted((r.k, r.bucket) for r in rows) == [("a", dt.date(2022, 12, 30)), ("a", dt.date(2022, 12, 31))]


def test_as_of_lookup_keeps_null_latest_and_orders_ties(spark):
    spine_df = spark.createDataFrame([(dt.date(2022, 1, d),) for d in range(1, 6)], "day date")
    facts = spark.createDataFrame([
        (dt.date(2022, 1, 2), 1, 0.5),
        (dt.date(2022, 1, 2), 2, 0.7),   # later report of the same day wins
        (dt.date(2022, 1, 4), 1, None),  # latest report has no value: NULL, not 0.7
    ], "day date, seq int, apy double")
    got = {r.day.day: r.apy for r in as_of_lookup(spine_df, facts, [], "day", ["apy"], ["seq"]).collect()}
    assert got == {1: None, 2: 0.7, 3: 0.7, 4: None, 5: None}


def test_cumulative_as_of_counts_facts_before_targets(spark):
    targets = spark.createDataFrame([("w", dt.date(2022, 1, 3), 10.0), ("w", dt.date(2022, 1, 1), 1.0),
                                     ("x", dt.date(2022, 1, 1), 0.0)], "k string, day date, r double")
    facts = spark.createDataFrame([("w", dt.date(2021, 12, 31), 2.0), ("w", dt.date(2022, 1, 3), 3.0),
                                   ("w", dt.date(2022, 1, 4), 100.0)], "k string, day date, net double")
    got = {(r.k, r.day.day): r.total for r in cumulative_as_of(targets, facts, ["k"], "day", "net", "total").collect()}
    assert got == {("w", 3): 5.0, ("w", 1): 2.0, ("x", 1): 0.0}


def test_exposure_buckets_and_mature_day_rounding(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (49.9,), (50.0,), (250.0,), (-3.0,)], "p double")
    got = [r.b for r in df.select(exposure_bucket(F.col("p")).alias("b")).collect()]
    assert got == ["<10", "10-49", "10-49", "50-249", "250+", "<10"]
    # max day 10 -> limit round(8.5) = 9 (halves up); max day 30 -> round(25.5) = 26.
    rows = [("a", "Jan 2022", d, 1.0) for d in range(1, 11)] + [("b", "Feb 2022", d, 0.0) for d in range(1, 31)]
    grid = spark.createDataFrame(rows, "address string, cohort string, day int, running_amount double")
    kept = trim_to_mature_days(grid).groupBy("cohort").agg(F.max("day").alias("m"))
    assert {r.cohort: r.m for r in kept.collect()} == {"Jan 2022": 9, "Feb 2022": 26}


def test_token_supply_overflow_and_repeats(spark):
    from ledgerlens.operators.transfers import token_supply_daily
    from ledgerlens.sources import SCHEMAS

    zero, a, b, w = bytes(20), b"\x0a" * 20, b"\x0b" * 20, b"\x0c" * 20
    big = Decimal(9 * 10 ** 37)

    def row(tok, day, frm, to, value, i):
        return (tok, frm, to, value, dt.datetime(2022, 1, day, 12), 100 + i, bytes([i]) * 32, i)

    # Made-up mints and burns: token a overflows 38 digits on day 2; token b repeats a burn log.
    rows = [row(a, 1, zero, w, Decimal(5), 1), row(a, 2, zero, w, big, 2), row(a, 2, zero, w, big, 3),
            row(a, 3, zero, w, Decimal(1), 4), row(b, 2, zero, w, Decimal(7), 5),
            row(b, 4, w, zero, Decimal(2), 6), row(b, 4, w, zero, Decimal(2), 6)]
    out = token_supply_daily(spark.createDataFrame(rows, SCHEMAS["token_transfers"]), "2022-01-05")
    got = {(bytes(r.token)[:1], r.day.day): (r.minted, r.burned, r.net, r.supply) for r in out.collect()}
    d = Decimal
    assert got == {
        (b"\x0a", 1): (d(5), d(0), d(5), d(5)), (b"\x0a", 2): (None, d(0), None, None),
        (b"\x0a", 3): (d(1), d(0), d(1), None), (b"\x0a", 4): (d(0), d(0), d(0), None),
        (b"\x0a", 5): (d(0), d(0), d(0), None),
        (b"\x0b", 2): (d(7), d(0), d(7), d(7)), (b"\x0b", 3): (d(0), d(0), d(0), d(7)),
        (b"\x0b", 4): (d(0), d(2), d(-2), d(5)), (b"\x0b", 5): (d(0), d(0), d(0), d(5)),
    }


def test_pool_reserves_overflow_and_repeats(spark):
    from ledgerlens.operators.liquidity import pool_reserves_daily
    from ledgerlens.sources import SCHEMAS

    p, q, s = b"\x0a" * 20, b"\x0b" * 20, b"\x0c" * 20
    big = Decimal(9 * 10 ** 37)

    def row(pool, day, event, a0, a1, i):
        return (pool, event, dt.datetime(2022, 1, day, 12), bytes([i]) * 32, i, s, a0, a1, Decimal(1))

    # Made-up pool logs: pool p overflows 38 digits in amount0 on day 2; pool q repeats a swap log
    # and has an event that does not move reserves.
    rows = [row(p, 1, "mint", Decimal(5), Decimal(6), 1), row(p, 2, "swap", big, Decimal(-1), 2),
            row(p, 2, "swap", big, Decimal(-1), 3), row(p, 3, "burn", Decimal(1), Decimal(1), 4),
            row(q, 2, "mint", Decimal(7), Decimal(8), 5), row(q, 4, "swap", Decimal(-2), Decimal(3), 6),
            row(q, 4, "swap", Decimal(-2), Decimal(3), 6), row(q, 5, "collect", Decimal(9), Decimal(9), 7)]
    out = pool_reserves_daily(spark.createDataFrame(rows, SCHEMAS["pool_logs"]), "2022-01-05")
    got = {(bytes(r.pool)[:1], r.day.day): (r.reserve0, r.reserve1) for r in out.collect()}
    d = Decimal
    assert got == {
        (b"\x0a", 1): (d(5), d(6)), (b"\x0a", 2): (None, d(4)), (b"\x0a", 3): (None, d(3)),
        (b"\x0a", 4): (None, d(3)), (b"\x0a", 5): (None, d(3)),
        (b"\x0b", 2): (d(7), d(8)), (b"\x0b", 3): (d(7), d(8)), (b"\x0b", 4): (d(5), d(11)),
        (b"\x0b", 5): (d(5), d(11)),
    }
