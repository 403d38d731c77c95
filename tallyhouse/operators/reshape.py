"""Pivot and unpivot operators."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import ColumnOrName, as_column, named
from tallyhouse.functions.text import sanitize_column_name
from tallyhouse.operators.discovery import get_column_values
from tallyhouse.operators.projection import choose_columns


def pivot_columns(
    column: ColumnOrName,
    values: Sequence | Mapping[object, str],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Column], Column] = operator.eq,
    then_value: object = 1,
    else_value: object = 0,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one aggregate per value for ``groupBy(...).agg``, counting matching rows by default.

    Several pivots can share one aggregation, and ``compare`` may be a pattern or range predicate,
    so a row can contribute to several columns. Columns are named after the values, or after their
    labels if ``values`` is a mapping.
    For distinct counts pass ``aggregate=F.count_distinct`` and ``else_value=None``.
    """
    labels = (
        values
        if isinstance(values, Mapping)
        else {value: str(value) for value in values}
    )
    agg_exprs = []
    for value, label in labels.items():
        expr = when(compare(as_column(column), lit(value)), then_value).otherwise(
            else_value
        )
        name = prefix + label + suffix
        agg_exprs.append(
            aggregate(expr).alias(sanitize_column_name(name) if slug_names else name)
        )
    return agg_exprs


def dynamic_pivot(df: DataFrame, group_by: Sequence[str], label: Column) -> DataFrame:
    """Pivot to one row per group, with a count column for each distinct ``label``.

    Rows with a null label are not counted, but their group still appears. Missing counts are 0.
    """
    labelled_df = df.select(*group_by, label.alias("_label"))
    labels = sorted(
        get_column_values(labelled_df, "_label", where=col("_label").isNotNull())
    )
    if len({name.lower() for name in labels}) < len(labels):
        raise ValueError("Labels that differ only in case cannot both name a column.")
    if not labels:
        return labelled_df.select(*group_by).distinct()
    pivoted_df = labelled_df.groupBy(*group_by).pivot("_label", labels).count()
    return pivoted_df.withColumns(
        {name: coalesce(named(name), lit(0)) for name in labels}
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    *,
    cast_to: DataType | str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns not in ``keep`` or ``remove`` into name/value rows, preserving nulls."""
    id_columns = [named(name) for name in keep]
    value_columns = choose_columns(df.columns, exclude=[*keep, *remove])
    if not value_columns:
        name = lit(None).cast("string")
        value = lit(None).cast(cast_to)
        return df.select(
            *id_columns, name.alias(field_name), value.alias(value_name)
        ).limit(0)
    cast_df = df.select(
        *id_columns, *(named(name).cast(cast_to).alias(name) for name in value_columns)
    )
    return cast_df.unpivot(
        id_columns, [named(name) for name in value_columns], field_name, value_name
    )
