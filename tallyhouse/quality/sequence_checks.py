"""Checks that compare consecutive rows, within groups or across a whole table."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, try_add

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.dates import add_units
from tallyhouse.functions.text import sanitize_column_name
from tallyhouse.operators.ordering import with_next, with_previous
from tallyhouse.quality.finding import Finding

# Required comparison between a range's end and the next range's start, for each gap rule.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> Finding:
    """Find values that are not the previous value plus ``interval`` (in time ``unit``, if set)."""
    previous_name = sanitize_column_name(f"previous_{column}")
    value = col(column)
    previous = col(previous_name)
    if unit:
        is_sequential = value.cast("timestamp_ntz") == add_units(
            previous, interval, unit
        )
    else:
        is_sequential = value.eqNullSafe(try_add(previous, lit(interval)))
    non_null_df = df.select(*group_by, column).where(value.isNotNull())
    lagged_df = with_previous(non_null_df, group_by, [column], {previous_name: column})
    return Finding(lagged_df.where(previous.isNotNull() & ~is_sequential))


def mutually_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> Finding:
    """Find ranges that have invalid bounds, overlap the next range or violate the gap rule.

    The bounds are SQL expressions. A null bound is a failure.
    """
    _validate_gap_rule(gaps)
    return find_invalid_ranges(
        with_next_range_start(df, lower, upper, partition_by), gaps, zero_length_allowed
    )


def with_next_range_start(
    df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Pair each range with the next range's start. The result can be reused across gap rules."""
    bounds = expr(lower).alias("lower_bound"), expr(upper).alias("upper_bound")
    order_by = asc_nulls_last("lower_bound"), asc_nulls_last("upper_bound")
    lead_columns = {"next_lower_bound": "lower_bound", "_has_next": lit(True)}
    return with_next(
        df.select(*partition_by, *bounds), partition_by, order_by, lead_columns
    )


def find_invalid_ranges(
    ranges: DataFrame, gaps: str, zero_length_allowed: bool = False
) -> Finding:
    """Check :func:`with_next_range_start` output; ``bounds_ok`` and ``gap_ok`` show what failed."""
    _validate_gap_rule(gaps)
    start = col("lower_bound")
    end = col("upper_bound")
    bounds_ok = is_true(start <= end if zero_length_allowed else start < end)
    gap_ok = col("_has_next").isNull() | is_true(
        GAP_RULES[gaps](end, col("next_lower_bound"))
    )
    flagged_df = ranges.withColumns({"bounds_ok": bounds_ok, "gap_ok": gap_ok}).drop(
        "_has_next"
    )
    return Finding(flagged_df.where("NOT (bounds_ok AND gap_ok)"))


def _validate_gap_rule(gaps: str) -> None:
    if gaps not in GAP_RULES:
        raise ValueError(
            f"Unknown gap mode {gaps!r}; use one of {', '.join(GAP_RULES)}."
        )
