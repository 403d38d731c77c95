"""Row-level checks, implemented as filters to allow predicate pushdown where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, trim

from tallyhouse.functions.columns import any_of
from tallyhouse.quality.finding import Finding


def not_null(df: DataFrame, column: str) -> Finding:
    """Find rows where the column is null."""
    return Finding.where(df, col(column).isNull())


def not_empty_string(
    df: DataFrame, column: str, trim_whitespace: bool = True
) -> Finding:
    """Find rows where the column is an empty string, trimming spaces first by default."""
    text = trim(column) if trim_whitespace else col(column)
    return Finding.where(df, text == "")


def accepted_range(
    df: DataFrame,
    column: str,
    min_value: object = None,
    max_value: object = None,
    inclusive: bool = True,
) -> Finding:
    """Find rows with out-of-range values. Each bound is a literal, Column or SQL expression."""
    value, violations = col(column), []
    if min_value is not None:
        lower_bound = _bound_to_column(min_value)
        violations.append(value < lower_bound if inclusive else value <= lower_bound)
    if max_value is not None:
        upper_bound = _bound_to_column(max_value)
        violations.append(value > upper_bound if inclusive else value >= upper_bound)
    return Finding.where(df, any_of(violations))


def expression_is_true(
    df: DataFrame, expression: str, column: str | None = None
) -> Finding:
    """Find rows where a SQL predicate is false. With ``column``, pass a suffix such as ``> 0``."""
    return Finding.where(df, ~expr(f"{column} {expression}" if column else expression))


def values_equal(
    df: DataFrame, actual: str, expected: str, null_safe: bool = False
) -> Finding:
    """Find rows where two SQL expressions differ, including null vs. non-null if ``null_safe``."""
    left, right = expr(actual), expr(expected)
    return Finding.where(df, ~left.eqNullSafe(right) if null_safe else left != right)


def _bound_to_column(bound: object) -> Column:
    return expr(bound) if isinstance(bound, str) else lit(bound)
