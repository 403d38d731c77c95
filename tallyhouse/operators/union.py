"""Union tables with different schemas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import named
from tallyhouse.operators.discovery import Relation
from tallyhouse.operators.projection import choose_columns


def union_by_name(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union all tables, matching columns by name.

    Each half is unioned recursively to keep plan analysis fast with hundreds of shards.
    """
    tables = list(tables)
    if not tables:
        raise ValueError("There are no tables to stack.")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    left = union_by_name(tables[:middle], fill_missing)
    right = union_by_name(tables[middle:], fill_missing)
    return left.unionByName(right, allowMissingColumns=fill_missing)


def union_relations(
    relations: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, DataType | str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables, merging their schemas with columns in first-seen order.

    Column names are case-insensitive, missing columns are filled with null, and differing types
    are widened unless overridden in ``column_types``. ``where`` filters each table before column
    selection. ``source_column`` is the first output column and holds each row's source table name.
    """
    overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }
    selected_columns = {
        name: choose_columns(df.columns, include, exclude)
        for name, df in relations.items()
    }
    if not any(selected_columns.values()):
        raise ValueError(f"No columns are left to union from {list(relations)}.")

    def apply_type_override(name: str) -> Column:
        override = overrides.get(name.lower())
        return (
            named(name) if override is None else named(name).cast(override).alias(name)
        )

    def prepare_relation(name: str, df: DataFrame) -> DataFrame:
        source_label = [lit(name).alias(source_column)] if source_column else []
        filtered_df = df if where is None else df.where(where)
        return filtered_df.select(
            *source_label, *map(apply_type_override, selected_columns[name])
        )

    return union_by_name(
        (prepare_relation(name, df) for name, df in relations.items()),
        fill_missing=True,
    )


def union_catalog_relations(
    spark: SparkSession, relations: Sequence[Relation], **options
) -> DataFrame:
    """Apply :func:`union_relations` to catalog tables, such as shards matching a pattern.

    Rows are labelled with the table name, qualified by database if the tables span several.
    """
    qualify = len({relation.database for relation in relations}) > 1
    labels = [
        f"{table.database}.{table.name}" if qualify else table.name
        for table in relations
    ]
    return union_relations(
        dict(zip(labels, (table.read(spark) for table in relations))), **options
    )
