"""Arithmetic helpers that handle nulls, division by zero and overflow."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, try_divide, try_subtract, when

from tallyhouse.functions.columns import ColumnOrName, as_column


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_add(*terms: ColumnOrName) -> Column:
    """Sum the terms, treating nulls as 0."""
    return reduce(operator.add, _nulls_to_zero(terms))


def safe_subtract(*terms: ColumnOrName) -> Column:
    """Subtract the remaining terms from the first, treating nulls as 0."""
    return reduce(operator.sub, _nulls_to_zero(terms))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or null if the denominator is 0 or null.

    Dividing two decimal sums directly would keep only six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_abs(whole_number: ColumnOrName) -> Column:
    """Return the absolute value, or null for the type's minimum value, which would overflow."""
    value = as_column(whole_number)
    return when(value < 0, try_subtract(lit(0), value)).otherwise(value)


def rounded_ratio(numerator: Column, count: Column, places: int) -> Column:
    """Divide a decimal by a count, rounding half away from zero; return null if the count is 0.

    Spark rounds a decimal quotient to six places, so rounding it again can round up a value just
    below the midpoint. Using the remainder avoids this double rounding.
    """
    count = nullif(count, lit(0))
    scaled = F.abs(numerator) * 10**places
    remainder = scaled % count
    rounded = (scaled - remainder) / count + (remainder * 2 >= count).cast("int")
    return when(numerator < 0, -rounded).otherwise(rounded) / 10**places


def width_bucket(
    value: ColumnOrName,
    low: Column | Decimal | float,
    high: Column | Decimal | float,
    buckets: Column | int,
) -> Column:
    """Return the equal-width bucket index: 0 below ``low``, ``buckets + 1`` at or above ``high``.

    Unlike Spark's built-in function, this computes in the input's data type, so a decimal amount
    exactly on a boundary always falls into the upper bucket.
    """
    value = as_column(value)
    scaled = (value - low) * buckets
    span = lit(high) - low
    index = F.round((scaled - scaled % span) / span) + 1
    bucket = when(value < low, 0).when(value >= high, lit(buckets) + 1).otherwise(index)
    return bucket.cast("int")


def _nulls_to_zero(terms: Sequence[ColumnOrName]) -> list[Column]:
    if not terms:
        raise ValueError("Give at least one term.")
    return [or_zero(term) for term in terms]
