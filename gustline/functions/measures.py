"""Rounding, truncation and exact sums of provider values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Veltkamp splitting constant 2**27 + 1, used to split a double into two
# halves whose products with a small integer are exact.
_SPLIT = 134217729.0


def round_half_even(x: Column, scale: int = 2) -> Column:
    """Round the exact binary value of ``x`` to ``scale`` decimals, exact ties
    to even (0.125 -> 0.12, 0.375 -> 0.38, 2.675 -> 2.67 because the double
    2.675 lies just below the tie). NaN and infinities pass through.

    ``x * 10**scale`` is rounded to the nearest integer; when that product
    lands exactly on a half in double arithmetic, the rounding error of the
    product (computed exactly by Dekker's splitting) decides the side.
    """
    factor = float(10 ** scale)
    x = x.cast("double")
    p = x * F.lit(factor)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(factor) - p) + lo * F.lit(factor)
    base = F.floor(p).cast("double")
    nearest = F.bround(p, 0)
    tie = (p - base) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), base + F.lit(1.0))
        .when(tie & (err < 0), base)
        .otherwise(nearest)
    )
    return F.when(F.isnan(p) | (F.abs(p) == F.lit(float("inf"))), x).otherwise(
        rounded / F.lit(factor)
    )


def truncate_to_int(x: Column) -> Column:
    """Truncate toward zero to an int; null for NaN, infinite or out of range."""
    return x.cast("double").try_cast("int")


# Sums hold 32 bits of each value in a long, which leaves room for 2**31 rows.
_LANE = 2.0 ** 32


def sum_lanes(x: Column) -> list[Column]:
    """A double split into parts whose sums do not depend on the order of rows:
    four longs for the bits from 2**63 down to 2**-64, and a double for values
    that do not fit in them (2**63 and more, NaN and infinities; null otherwise).

    Sum each part over a group, and again over groups to be joined, and give the
    sums to ``total_of_lanes``. Only three or more finite values of 2**63 and more
    in one group can still give a sum that depends on their order.
    """
    fits = F.abs(x) < F.lit(2.0 ** 63)
    inside = F.when(fits, x)
    whole = inside.cast("long")
    upper = (inside - whole.cast("double")) * F.lit(_LANE)
    lower = (upper - upper.cast("long").cast("double")) * F.lit(_LANE)
    return [
        F.shiftright(whole, 32), whole.bitwiseAND(F.lit(0xFFFFFFFF)), upper.cast("long"), lower.cast("long"),
        F.when(~fits, x),
    ]


def total_of_lanes(high: Column, low: Column, upper: Column, lower: Column, rest: Column) -> Column:
    """The sum of doubles from the sums of their parts; null if there were none."""
    upper = upper + F.shiftright(lower, 32)
    low = low + F.shiftright(upper, 32)
    high = high + F.shiftright(low, 32)
    bits = [part.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") for part in (low, upper, lower)]
    total = high.cast("double") * F.lit(_LANE) + bits[0] + bits[1] / F.lit(_LANE) + bits[2] / F.lit(_LANE) / F.lit(_LANE)
    return F.when(rest.isNull(), total).otherwise(rest + F.coalesce(total, F.lit(0.0)))
