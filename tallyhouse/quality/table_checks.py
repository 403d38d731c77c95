"""Checks that compare a table with another table (``to``) or with a list of expected columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, nullif, stack, when
from pyspark.sql.types import FractionalType

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import named
from tallyhouse.operators.joins import compare_key_counts, lookup
from tallyhouse.operators.projection import choose_columns
from tallyhouse.quality.finding import Finding
from tallyhouse.runtime import create_literal_df


def relationships(df: DataFrame, column: str, to: DataFrame, field: str) -> Finding:
    """Find non-null foreign keys missing from the parent's ``field`` and count the orphaned rows.

    Child rows are aggregated by key before the join, so prefer this check for large fact tables.
    """
    key_counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return Finding(
        relationships_where(key_counts, column, to, field).rows, "sum(row_count)"
    )


def relationships_where(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: Column | str = "true",
    to_condition: Column | str = "true",
) -> Finding:
    """Find orphaned child rows, keeping all columns, with an optional filter on each table."""
    child_df = df.where(from_condition).where(col(column).isNotNull())
    parent_keys = to.where(to_condition).select(col(field).alias(column)).distinct()
    return Finding(lookup(child_df, parent_keys, [column], "left_anti"))


def cardinality_equality(
    df: DataFrame, column: str, to: DataFrame, field: str
) -> Finding:
    """Find values whose counts differ, with one row per ``side`` ('a' or 'b') containing them."""
    counts = compare_key_counts(
        df, to.select(col(field).alias(column)), [column], ("_a", "_b")
    )
    side_counts = stack(lit(2), lit("a"), "_a", lit("b"), "_b").alias(
        "side", "num_rows"
    )
    mismatches = counts.where(col("_a") != col("_b")).select(column, side_counts)
    return Finding(
        mismatches.where(col("num_rows") > 0).select("side", column, "num_rows")
    )


def equal_rowcount(
    df: DataFrame, to: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> Finding:
    """Return both row counts for every group. The failure metric sums the absolute differences.

    A group missing from one table has a null count on that side and fails only if ``strict``.
    """
    counts = _compare_row_counts(df, to, group_by, ("count_a", "count_b"))
    differences = {
        "diff_count": F.abs(col("count_a") - col("count_b")),
        "strict_diff_count": F.abs(or_zero("count_a") - or_zero("count_b")),
    }
    fail_calc = "sum(strict_diff_count)" if strict else "sum(diff_count)"
    return Finding(counts.withColumns(differences), fail_calc)


def fewer_rows_than(
    df: DataFrame, to: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> Finding:
    """Return both row counts for every group. The failure metric sums excess rows; ties count as 1.

    A group missing from one table has a null count on that side and can fail only if ``strict``.
    """

    def count_excess(left: Column, right: Column) -> Column:
        return when(left >= right, greatest(left - right, lit(1))).otherwise(0)

    names = ("count_our_model", "count_comparison_model")
    deltas = {
        "row_count_delta": count_excess(*map(col, names)),
        "strict_delta": count_excess(*map(or_zero, names)),
    }
    fail_calc = "sum(strict_delta)" if strict else "sum(row_count_delta)"
    return Finding(
        _compare_row_counts(df, to, group_by, names).withColumns(deltas), fail_calc
    )


def equality(
    df: DataFrame,
    to: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> Finding:
    """Find distinct rows present in only one table, with the direction in ``which_diff``.

    Fractional columns are first rounded to ``precision`` decimal places. A single aggregation
    computes both directions. The failure metric is the number of differing rows plus the absolute
    difference between the two directions' counts.
    """
    columns, other_columns = (
        choose_columns(side.columns, include, exclude) for side in (df, to)
    )
    expected = {name.lower() for name in include or columns}
    if any(
        {name.lower() for name in side} != expected for side in (columns, other_columns)
    ):
        raise ValueError(f"Cannot compare the columns {columns} with {other_columns}.")

    def round_columns(input_df: DataFrame) -> DataFrame:
        fractional = [
            f.name for f in input_df.schema if isinstance(f.dataType, FractionalType)
        ]
        return input_df.withColumns(
            {name: F.round(named(name), precision) for name in fractional}
        )

    dfs = (df, to) if precision is None else (round_columns(df), round_columns(to))
    diff_label = when(col("_in_b") == 0, "a_minus_b").when(
        col("_in_a") == 0, "b_minus_a"
    )
    diff_df = (
        compare_key_counts(*dfs, columns, ("_in_a", "_in_b"))
        .where(diff_label.isNotNull())
        .select(diff_label.alias("which_diff"), *map(named, columns))
    )
    max_count = "greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))"
    return Finding(diff_df, f"2 * {max_count}")


def columns_match(
    df: DataFrame, columns: Sequence[str], ignore_case: bool = True
) -> Finding:
    """Find unexpected or missing columns; ``found_in`` is 'table' or 'list', respectively."""
    normalize_case = str.lower if ignore_case else str
    actual = set(map(normalize_case, df.columns))
    expected = set(map(normalize_case, columns))
    rows = [
        (name, "table" if name in actual else "list")
        for name in sorted(actual ^ expected)
    ]
    return Finding(
        create_literal_df(df.sparkSession, rows, "column_name string, found_in string")
    )


def _compare_row_counts(
    left: DataFrame,
    right: DataFrame,
    group_by: Sequence[str],
    count_columns: tuple[str, str],
) -> DataFrame:
    counts = compare_key_counts(left, right, group_by, count_columns)
    if not group_by:
        return counts
    return counts.withColumns({name: nullif(name, lit(0)) for name in count_columns})
