"""Arithmetic on doubles that treats infinity as valid and uses only null for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN, such as the result of ``0 * inf`` or ``inf - inf``, with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def is_finite_positive(value: Column) -> Column:
    """Check that ``value`` is finite and positive, so that its logarithm is finite."""
    return (value > 0) & (value < float("inf"))


def divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning signed infinity for a zero divisor (respecting -0.0) and null for 0 / 0.

    The margin rules depend on this: stock with no sales has infinite cover and is marked down,
    whereas a null would exempt it.
    """
    return nan_to_null(
        coalesce(try_divide(dividend, divisor), dividend * F.pow(divisor, -1.0))
    )


def divide_or_null(dividend: Column, divisor: Column) -> Column:
    """Divide, returning null for a zero divisor. Use for prices, where infinity is invalid."""
    return nan_to_null(try_divide(dividend, divisor))


def round_half_even(value: Column, places: int) -> Column:
    """Round to ``places`` decimals by scaling, then rounding half to even."""
    scale = 10.0**places
    return rint(value * scale) / scale


def round_whole(value: Column) -> Column:
    """Round to a whole number, with ties away from zero.

    Equivalent to ``F.round``, which converts every double to a decimal and is many times slower.
    """
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) * 0.5).otherwise(
        nearest
    )


def round_cents(column: str) -> Column:
    """Round the named column to two decimals, with ties away from zero as in ``round_whole``.

    A run rounds hundreds of columns, and a SQL string needs one Py4J call instead of dozens.
    """
    cents = f"`{column}` * 100"
    is_tie = f"abs({cents} - rint({cents})) = 0.5"
    return expr(f"if({is_tie}, {cents} + sign({cents}) * 0.5, rint({cents})) / 100")


def at_most(value: Column, limit: Column) -> Column:
    """Cap ``value`` at ``limit``. Unlike with ``F.least``, a null value stays null."""
    return when(limit < value, limit).otherwise(value)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))
