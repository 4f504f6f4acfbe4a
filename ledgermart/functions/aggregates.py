"""Aggregates over decimal amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, try_sum

USD_TOTAL = "decimal(38,2)"


def usd_sum(column: str) -> Column:
    """Return the exact sum of USD amounts, or null if there are no non-null values."""
    return F.sum(column).cast(USD_TOTAL)


def usd_or_zero(amount: Column) -> Column:
    """Cast an amount to the USD total type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(USD_TOTAL)


def usd_sum_or_zero(column: str) -> Column:
    """Return the exact sum of USD amounts, or 0 if there are no non-null values."""
    return usd_or_zero(F.sum(column))


def unrounded_mean(column: str) -> Column:
    """Return the mean of a decimal column as a double.

    ``avg`` would round to a few places beyond the column's scale. This uses an exact sum and falls
    back to doubles only on overflow.
    """
    total = coalesce(try_sum(column).cast("double"), F.sum(col(column).cast("double")))
    return try_divide(total, count(column))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since high-precision decimal division keeps only six places. Return null on division by 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
