"""Schema-driven projections that avoid hard-coded column lists."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import named, quoted
from tallyhouse.functions.text import empty_to_null


def choose_columns(
    names: Iterable[str], include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> list[str]:
    """Filter column names by a case-insensitive include or exclude list, preserving order."""
    if include and exclude:
        raise ValueError(
            "Give either columns to include or columns to exclude, not both."
        )
    filter_names = {name.lower() for name in include or exclude}
    return [name for name in names if (name.lower() in filter_names) == bool(include)]


def star(
    df: DataFrame,
    exclude: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
    table_alias: str | None = None,
) -> list[Column]:
    """Return all columns not in ``exclude``, optionally renamed, for ``select`` or ``groupBy``.

    ``table_alias`` qualifies the columns for use after a join with ``df.alias(table_alias)``.
    """
    qualifier = f"{quoted(table_alias)}." if table_alias else ""
    return [
        col(qualifier + quoted(name)).alias(prefix + name + suffix)
        for name in choose_columns(df.columns, exclude=exclude)
    ]


def nullify_empty(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in the given string columns (all of them by default)."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    selected_columns = choose_columns(string_columns, include=columns)
    return df.withColumns(
        {name: empty_to_null(named(name)) for name in selected_columns}
    )


def group_by_first(df: DataFrame, count: int) -> GroupedData:
    """Group by the first ``count`` columns."""
    if not 0 < count <= len(df.columns):
        raise ValueError(
            f"Cannot group by the first {count} of {len(df.columns)} columns."
        )
    return df.groupBy(*map(named, df.columns[:count]))
