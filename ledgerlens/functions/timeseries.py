"""Time-series building blocks: spines, running totals, fills, as-of lookups.

Design rules that keep these blocks scalable:

* Facts are aggregated to one row per (key, bucket) before any window, so a
  window partition is bounded by the number of buckets of one key, never by
  the number of raw rows.
* Spines are generated per key with ``explode(sequence(...))`` (a narrow
  operation after a small aggregate), not with a cross join plus filter.
* Minute-grain series use a two-level running total: one total per
  (key, day), an exclusive prefix over days (one tiny window per key), and
  a window inside each (key, day) plus the carried-in prefix.  Every window
  partition then holds at most one day of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.units import exact_running_sum

GRAIN_STEP = {"day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR", "minute": "INTERVAL 1 MINUTE"}


def bucket(col: Column | str, grain: str) -> Column:
    """Start of the UTC ``grain`` bucket (day, hour, minute) as a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc(grain, c)


def spine(starts: DataFrame, keys: Sequence[str], start_col: str, end: Column,
          grain: str = "day", out_col: str = "bucket") -> DataFrame:
    """One row per key and bucket from the key's start bucket to ``end``.

    ``starts`` holds one row per key with its first bucket in ``start_col``
    (a date for ``day`` grain, a truncated timestamp otherwise).  Keys whose
    start lies after ``end`` give no rows.
    """
    if grain == "day":
        step = F.expr("INTERVAL 1 DAY")
        stop = end.cast("date")
        first = F.col(start_col).cast("date")
    else:
        step = F.expr(GRAIN_STEP[grain])
        stop = bucket(end, grain)
        first = bucket(F.col(start_col), grain)
    return (
        starts.select(*keys, first.alias("_first"))
        .filter(F.col("_first") <= stop)
        .select(*keys, F.explode(F.sequence(F.col("_first"), stop, step)).alias(out_col))
    )


def running_total(df: DataFrame, keys: Sequence[str], order_col: str,
                  value_cols: Sequence[str], out_cols: Sequence[str] | None = None,
                  exact: bool = False, by_day: bool = False) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` per key in ``order_col`` order.

    ``df`` must hold at most one row per (keys, order_col).  With
    ``by_day=True`` the two-level form is used (see module docstring), which
    bounds every window partition to one UTC day of one key.  ``exact=True``
    uses exact decimal sums that turn NULL on overflow.
    """
    out_cols = list(out_cols or [f"{c}_running" for c in value_cols])
    keys = list(keys)

    def total(col: str, window: Window) -> Column:
        # NULL inputs count as 0; in exact mode a NULL marks an overflow and propagates.
        return exact_running_sum(col, window) if exact else F.coalesce(F.sum(col).over(window), F.lit(0.0))

    if not by_day:
        w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[total(c, w).alias(o) for c, o in zip(value_cols, out_cols)])

    blocked = df.withColumn("_blk", F.to_date(F.col(order_col)))
    agg = F.try_sum if exact else F.sum
    per_block = blocked.groupBy(*keys, "_blk").agg(
        *[agg(c).alias(f"_bt{i}") for i, c in enumerate(value_cols)],
        *[F.sum(F.col(c).isNull().cast("int")).alias(f"_bn{i}") for i, c in enumerate(value_cols)],
    )
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for i in range(len(value_cols)):
        if exact:
            # A block total is NULL when an input was NULL or the sum overflowed.
            bad = F.col(f"_bn{i}") + F.col(f"_bt{i}").isNull().cast("int")
            bad_before = F.coalesce(F.sum(bad).over(prior), F.lit(0))
            carry = F.when(bad_before > 0, F.lit(None)).otherwise(
                F.coalesce(F.try_sum(f"_bt{i}").over(prior), F.lit(0).cast(df.schema[value_cols[i]].dataType)))
        else:
            carry = F.coalesce(F.sum(f"_bt{i}").over(prior), F.lit(0.0))
        carries.append(carry.alias(f"_c{i}"))
    carry_df = per_block.select(*keys, "_blk", *carries)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = blocked.join(carry_df, on=[*keys, "_blk"], how="left")
    outs = []
    for i, (c, o) in enumerate(zip(value_cols, out_cols)):
        if exact:
            outs.append(F.try_add(F.col(f"_c{i}"), exact_running_sum(c, inner)).alias(o))
        else:
            outs.append((F.col(f"_c{i}") + total(c, inner)).alias(o))
    return joined.select(*df.columns, *outs)


def spine_state(grid: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str,
                sum_cols: Sequence[str], sum_out: Sequence[str], fill_cols: Sequence[str],
                tie_col: str | None = None) -> DataFrame:
    """Running sums and forward-filled values of ``facts`` read at every ``grid`` row.

    ``grid`` holds one row per (keys, time_col) and any other columns;
    ``facts`` holds rows of (keys, time_col, sum and fill columns, and
    optionally ``tie_col``, which orders the facts of one bucket and should
    be unique within it for fills to be deterministic).  At a grid
    row, a sum is the total of the key's facts up to and including its
    bucket and a fill value the latest non-NULL fact value (by bucket, then
    ``tie_col``).  Two-level form over the union of grid and fact rows: a
    per-(key, day) summary (combined map-side, so the grid rows add little
    to that shuffle), a carry window over days, and one window per
    (key, day) -- the dense rows are shuffled once.
    """
    keys, sum_cols, sum_out, fill_cols = list(keys), list(sum_cols), list(sum_out), list(fill_cols)
    tie = [tie_col] if tie_col else []
    f = facts.select(*keys, time_col, *sum_cols, *fill_cols, *tie, F.lit(0).alias("_side"))
    g = grid.withColumn("_side", F.lit(1))
    rows = f.unionByName(g, allowMissingColumns=True).withColumn("_blk", F.to_date(F.col(time_col)))
    latest = F.struct(F.col(time_col), *[F.col(c) for c in tie])
    per_block = rows.groupBy(*keys, "_blk").agg(
        *[F.sum(c).alias(f"_bt{i}") for i, c in enumerate(sum_cols)],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), latest)).alias(f"_bl{i}") for i, c in enumerate(fill_cols)])
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *keys, "_blk",
        *[F.coalesce(F.sum(f"_bt{i}").over(prior), F.lit(0.0)).alias(f"_c{i}") for i in range(len(sum_cols))],
        *[F.last(f"_bl{i}", ignorenulls=True).over(prior).alias(f"_f{i}") for i in range(len(fill_cols))])
    inner = (Window.partitionBy(*keys, "_blk").orderBy(time_col, "_side", *tie)
             .rowsBetween(Window.unboundedPreceding, 0))
    joined = rows.join(carry, on=[*keys, "_blk"], how="left")
    sums = [(F.col(f"_c{i}") + F.coalesce(F.sum(c).over(inner), F.lit(0.0))).alias(o)
            for i, (c, o) in enumerate(zip(sum_cols, sum_out))]
    fills = [F.coalesce(F.last(c, ignorenulls=True).over(inner), F.col(f"_f{i}")).alias(c)
             for i, c in enumerate(fill_cols)]
    state = joined.select(*grid.columns, "_side", *sums, *fills)
    return state.filter(F.col("_side") == 1).drop("_side")


def ceil_bucket(col: Column | str, grain: str) -> Column:
    """Start of the first ``grain`` bucket at or after ``col``.

    A value on a bucket start maps to itself, any other value to the next
    bucket start: the bucket whose start-of-bucket state it is part of.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = F.date_trunc(grain, c)
    return F.when(start == c, start).otherwise(start + F.expr(GRAIN_STEP[grain]))


def as_of_lookup(spine_df: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str,
                 value_cols: Sequence[str], order_cols: Sequence[str] = ()) -> DataFrame:
    """For each spine row, the values of the latest fact with time <= spine time.

    Both inputs carry ``time_col`` (same type) and ``keys``.  The latest fact
    is taken as a whole row, so its values are returned even when NULL (an
    older non-NULL value is never used).  Facts at equal time are ordered by
    ``order_cols``, last wins; facts sort before spine rows of equal time.
    Implemented as a union and one window, not a non-equi join.
    """
    keys = list(keys)
    packed = F.struct(*[F.col(c) for c in value_cols])
    f = facts.select(*keys, F.col(time_col).alias("_t"), F.lit(0).alias("_side"),
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                     packed.alias("_v"))
    s_cols = [c for c in spine_df.columns if c not in keys]
    s = spine_df.select(*keys, F.col(time_col).alias("_t"), F.lit(1).alias("_side"),
                        F.struct(*[F.col(c) for c in s_cols]).alias("_s"))
    u = f.unionByName(s, allowMissingColumns=True)
    order = [F.col("_t"), F.col("_side"), *[F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_cols))]]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    picked = u.withColumn("_last", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_side") == 1)
    return picked.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in s_cols],
                         *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def cumulative_as_of(targets: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str,
                     value_col: str, out_col: str) -> DataFrame:
    """Add to each target row the sum of fact values of its key with time <= its time.

    ``facts`` should be pre-aggregated to one row per (keys, time_col).
    Targets and facts are unioned and a running sum per key is read off at
    the target rows (facts sort first at equal time), so no range join is
    needed; the result is 0 before the first fact.
    """
    keys = list(keys)
    t_cols = [c for c in targets.columns if c not in keys and c != time_col]
    f = facts.select(*keys, time_col, F.col(value_col).cast("double").alias("_v"), F.lit(0).alias("_side"))
    t = targets.select(*keys, time_col, F.lit(None).cast("double").alias("_v"), F.lit(1).alias("_side"),
                       F.struct(*[F.col(c) for c in t_cols]).alias("_t"))
    u = f.unionByName(t, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(time_col, "_side").rowsBetween(Window.unboundedPreceding, 0)
    run = u.withColumn(out_col, F.coalesce(F.sum("_v").over(w), F.lit(0.0))).filter(F.col("_side") == 1)
    return run.select(*keys, time_col, *[F.col(f"_t.{c}").alias(c) for c in t_cols], out_col) \
        .select(*targets.columns, out_col)


def moving_average(col: str, keys: Sequence[str], order_col: str, rows: int = 8) -> Column:
    """Mean of ``col`` over this row and the ``rows - 1`` preceding rows of the key."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(rows - 1), 0)
    return F.avg(col).over(w)
