"""Aggregate checks on a whole column or per group. Each uses a single partial aggregation."""

from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide
from pyspark.sql.types import TimestampType

from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import (
    add_units,
    timestamp_ntz_literal,
    to_utc_timestamp_ntz,
)
from tallyhouse.quality.finding import Finding


def unique(df: DataFrame, column: str) -> Finding:
    """Find duplicate non-null values."""
    return unique_combination(df.where(named(column).isNotNull()), [column])


def unique_combination(df: DataFrame, columns: Sequence[str]) -> Finding:
    """Find duplicate combinations of column values, treating nulls as equal."""
    counts = df.groupBy(*map(named, columns)).agg(_row_count())
    return Finding(counts.where(col("row_count") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> Finding:
    """Find non-null values that are not in ``values``."""
    return _distinct_values(
        df.where(~col(column).isin(*values)).dropna(subset=[column]), column
    )


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> Finding:
    """Find the disallowed ``values`` that occur in the column."""
    return _distinct_values(df.where(col(column).isin(*values)), column)


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> Finding:
    """Find groups where the column is all null. Without ``group_by``, an empty table also fails."""
    non_null_count = count(column).alias("filled_count")
    if not group_by:
        # The limit lets the scan stop at the first non-null value.
        first_row_df = df.where(col(column).isNotNull()).limit(1)
        return Finding(first_row_df.agg(non_null_count).where("filled_count = 0"))
    groups = df.groupBy(*group_by).agg(_row_count(), non_null_count)
    return Finding(groups.where("filled_count = 0").drop("filled_count"))


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> Finding:
    """Find groups with exactly one distinct non-null value, i.e. where min equals max."""
    groups = df.groupBy(*group_by).agg(
        F.min(column).alias("constant_value"),
        F.max(column).alias("_highest"),
        _row_count(),
    )
    return Finding(
        groups.where(col("constant_value") == col("_highest")).drop("_highest")
    )


def not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1,
    group_by: Sequence[str] = (),
) -> Finding:
    """Find groups whose proportion of non-null values is outside the inclusive bounds."""
    groups = df.groupBy(*group_by).agg(
        _row_count(), count(column).alias("filled_count")
    )
    row_count = col("row_count")
    non_nulls = col("filled_count")
    min_count, max_count = (
        row_count * Decimal(str(bound)) for bound in (at_least, at_most)
    )
    failures = groups.where(~non_nulls.between(min_count, max_count))
    return Finding(
        failures.withColumn("not_null_proportion", try_divide(non_nulls, row_count))
    )


def recency(
    df: DataFrame,
    column: str,
    unit: str,
    interval: int,
    as_of: datetime | None = None,
    ignore_time: bool = False,
    group_by: Sequence[str] = (),
) -> Finding:
    """Find groups whose latest value is more than ``interval`` units before ``as_of``.

    ``as_of`` defaults to now. ``fails_by_date`` flags groups that are also stale when comparing
    dates only; with ``ignore_time``, only those fail. Naive timestamps are assumed to be UTC.
    """
    as_of = as_of or datetime.now(UTC).replace(tzinfo=None)
    df = df.withColumn("most_recent", col(column))
    if isinstance(df.schema["most_recent"].dataType, TimestampType):
        df = df.withColumn("most_recent", to_utc_timestamp_ntz("most_recent"))
    latest = col("most_recent")
    threshold = col("threshold")
    groups = (
        df.groupBy(*group_by)
        .agg(F.max(latest).alias("most_recent"))
        .withColumn(
            "threshold", add_units(timestamp_ntz_literal(as_of), -interval, unit)
        )
        .withColumn("fails_by_date", latest.cast("date") < threshold.cast("date"))
    )
    return Finding(
        groups.where(col("fails_by_date") if ignore_time else latest < threshold)
    )


def _row_count() -> Column:
    return count("*").alias("row_count")


def _distinct_values(df: DataFrame, column: str) -> Finding:
    return Finding(df.groupBy(col(column).alias("value_field")).agg(_row_count()))
