"""Exact arithmetic for money, sentiment and score means.

Money is stored as double with two decimals. Summing doubles depends on the
order of addition, so sums are taken over whole cents in decimals of 38 digits and
converted once, by a single correctly rounded division, at the end. The same
holds for sentiment (two decimals, summed in ten-thousandths) and for churn
scores (summed in integer points). ANSI mode makes an integer overflow fail
the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_UNIT = 10000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents_sql(amount: str) -> str:
    """SQL for the whole cents of a two-decimal double, as a decimal that can be summed.

    One absurd amount must not stop every report that sums money: what lies
    beyond 10^26 either way, infinities included, counts as 10^26.
    """
    limited = f"least(greatest({amount}, -1e26D), 1e26D)"
    # Whole numbers round an everyday amount much faster than decimals do, to the same cent.
    cents = f"abs({amount} * 100)"
    near = (f"(floor({cents}) + CASE WHEN {cents} - floor({cents}) >= 0.5D THEN 1L ELSE 0L END)"
            f" * CASE WHEN {amount} < 0 THEN -1L ELSE 1L END")
    return (f"CASE WHEN abs({amount}) < 1e12D THEN CAST({near} AS DECIMAL(29,0))"
            f" WHEN {amount} IS NOT NULL THEN CAST(ROUND({limited} * 100) AS DECIMAL(29,0)) END")


def to_cents(col: str) -> Column:
    """Whole cents of a two-decimal double column."""
    return F.expr(cents_sql(f"`{col}`"))


def cents_to_money(col: str | Column) -> Column:
    """Cents back to a double: the double nearest to the exact amount."""
    return _c(col).cast("double") / F.lit(100.0)


def to_units(col: str | Column, unit: int = SENTIMENT_UNIT) -> Column:
    """A fixed-point value in integer ``unit``-ths, as a long."""
    return F.round(_c(col) * unit).cast("long")


def exact_mean(units_sum: str | Column, count: str | Column, unit: int,
               default: float | None = None) -> Column:
    """``units_sum / (count * unit)`` as one correctly rounded division.

    Both operands are exact integers below 2**53, so the result is the double
    nearest to the exact mean. ``default`` replaces an empty mean.
    """
    mean = _c(units_sum).cast("double") / (_c(count).cast("double") * F.lit(float(unit)))
    if default is None:
        return F.when(_c(count) > 0, mean)
    return F.when(_c(count) > 0, mean).otherwise(F.lit(float(default)))


def round_half_up_ratio(numerator: str | Column, denominator: str | Column,
                        places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Inputs are non-negative exact integers (points, counts). The rounding is
    done in integer arithmetic, ``floor((2 * n * 10**p + d) / (2 * d))``, so no
    binary fraction decides a tie; the result is divided once at the end.
    NULL when the denominator is 0.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    scale = 10 ** places
    top = n * (2 * scale) + d
    bottom = d * 2
    # (top - top mod bottom) is a multiple of bottom, so this division is exact.
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, scaled.cast("double") / F.lit(float(scale)))
