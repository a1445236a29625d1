"""Units, addresses and exact decimal arithmetic.

Raw token amounts are ``decimal(38,0)``.  Sums of raw amounts stay exact;
a sum that does not fit 38 digits becomes NULL instead of raising or
wrapping (``try_sum`` / ``try_add`` / ``try_subtract``).  Scaled amounts
are doubles: ``value / 10^decimals`` is computed in floating point, so a
value near ``10^37`` still gives a finite double.

Where a total beyond 38 digits is only a step on the way, it is a wide number:
a struct of ``high`` and ``low`` that stands for ``high * 10^20 + low``.  After
:func:`comparable` they compare as the numbers do, with ``max``, ``greatest`` or ``<``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# The zero address: sender of mints and receiver of burns.
ZERO_ADDRESS = bytes(20)


def zero_address() -> Column:
    return F.lit(ZERO_ADDRESS)


def scale(raw: Column | str, decimals: int | Column = 18) -> Column:
    """Raw integer amount to token units as a double."""
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    if isinstance(decimals, int):
        return raw_col.cast("double") / F.lit(float(10 ** decimals))
    return raw_col.cast("double") / F.pow(F.lit(10.0), decimals.cast("double"))


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum; NULL when it does not fit 38 digits."""
    return F.try_sum(col)


def exact_sub(a: Column, b: Column) -> Column:
    return F.try_subtract(a, b)


def exact_running_sum(col: Column | str, window: Window) -> Column:
    """Running exact decimal sum over ``window``.

    NULL inputs here only come from earlier overflow, so once any NULL is in
    the frame the running sum is NULL too (``try_sum`` alone would skip it).
    """
    c = F.col(col) if isinstance(col, str) else col
    nulls = F.sum(F.when(c.isNull(), 1).otherwise(0)).over(window)
    return F.when(nulls > 0, F.lit(None)).otherwise(F.try_sum(c).over(window))


WIDE_BASE = Decimal(10 ** 20)


def _wide(high: Column, low: Column) -> Column:
    return F.struct(high.cast("decimal(38,0)").alias("high"), low.cast("decimal(38,0)").alias("low"))


def wide(raw: Column) -> Column:
    """A raw amount as a wide number."""
    return _wide(F.call_function("div", raw, F.lit(WIDE_BASE)), raw % F.lit(WIDE_BASE))


def wide_sum(number: str, window: Window | None = None) -> Column:
    """Exact sum of a column of wide numbers, by group or over ``window``; 0 without rows."""
    sums = [F.sum(f"{number}.{part}") for part in ("high", "low")]
    return _wide(*[F.coalesce(s if window is None else s.over(window), F.lit(0)) for s in sums])


def wide_add(number: Column, other: Column) -> Column:
    return _wide(*[number[part] + other[part] for part in ("high", "low")])


def wide_sub(number: Column, other: Column) -> Column:
    return _wide(*[number[part] - other[part] for part in ("high", "low")])


def comparable(number: Column) -> Column:
    """The one form of a wide number in which ``low`` is at least 0 and below 10^20."""
    rest = F.pmod(number["low"], F.lit(WIDE_BASE))
    return _wide(number["high"] + F.call_function("div", number["low"] - rest, F.lit(WIDE_BASE)), rest)


def narrow(number: Column) -> Column:
    """A wide number of at most 38 digits as a raw amount."""
    return (number["high"] * F.lit(WIDE_BASE) + number["low"]).cast("decimal(38,0)")


def wide_double(number: Column) -> Column:
    return number["high"].cast("double") * float(WIDE_BASE) + number["low"].cast("double")


def trimmed(column: str) -> Column:
    """Text without surrounding white space: blanks, tabs and line ends."""
    return F.btrim(F.col(column), F.lit(" \t\n\r\f\v"))
