"""Discover distinct column values and catalog relations."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from tallyhouse.functions.columns import ColumnOrName, as_column, quoted
from tallyhouse.operators.ordering import get_top_rows

_MISSING_TABLE_ERRORS = ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND")


class Relation(NamedTuple):
    """A table or view in the catalog."""

    database: str
    name: str
    is_view: bool

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(f"{quoted(self.database)}.{quoted(self.name)}")


def value_counts(
    df: DataFrame, column: ColumnOrName, where: Column | str | None = None
) -> DataFrame:
    """Return each distinct ``column_value``, including null, with its ``row_count``."""
    filtered_df = df if where is None else df.where(where)
    grouped = filtered_df.groupBy(as_column(column).alias("column_value"))
    return grouped.agg(F.count("*").alias("row_count"))


def get_top_values(
    load_table: Callable[[], DataFrame],
    column: ColumnOrName,
    count: int,
    where: Column | str | None = None,
    default: DataFrame | None = None,
) -> DataFrame:
    """Return the ``count`` most frequent values of ``column`` with their ``value_rank``.

    If ``load_table`` fails because the table does not exist, return ``default`` when provided
    and re-raise otherwise.
    """
    try:
        df = load_table()
    except AnalysisException as error:
        if default is None or error.getCondition() not in _MISSING_TABLE_ERRORS:
            raise
        return default
    return get_top_rows(
        value_counts(df, column, where), _most_frequent_first(), count, "value_rank"
    )


def get_column_values(
    df: DataFrame,
    column: ColumnOrName,
    *,
    where: Column | str | None = None,
    order_by: Sequence[Column] = (),
    max_records: int | None = None,
) -> list:
    """Collect a column's distinct values into a list, e.g. to name pivot columns.

    ``order_by`` may use ``column_value``, ``row_count`` and aggregates of other columns; the
    default is most frequent first. All values are returned unless ``max_records`` is set.
    """
    sorted_df = value_counts(df, column, where).orderBy(
        *order_by, *_most_frequent_first()
    )
    rows = sorted_df.collect() if max_records is None else sorted_df.take(max_records)
    return [row.column_value for row in rows]


def find_relations(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> list[Relation]:
    """List the tables and views matching the database and table patterns but not ``exclude``.

    All patterns use ``LIKE`` syntax and are case-insensitive.
    """
    table_name = col("tableName")
    is_match = (
        ~col("isTemporary")
        & table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
    )
    databases = spark.sql("SHOW DATABASES").where(
        col("namespace").ilike(database_pattern)
    )
    relations = []
    for (database,) in databases.collect():
        views = {
            row.viewName
            for row in spark.sql(f"SHOW VIEWS IN {quoted(database)}").collect()
        }
        tables = (
            spark.sql(f"SHOW TABLES IN {quoted(database)}")
            .where(is_match)
            .select(table_name)
        )
        relations += [
            Relation(database, name, name in views) for (name,) in tables.collect()
        ]
    return sorted(relations)


def find_relations_by_prefix(
    spark: SparkSession, database: str, prefix: str, exclude: str = ""
) -> list[Relation]:
    """List the relations in ``database`` whose names start with the literal ``prefix``."""
    return find_relations(
        spark,
        _escape_like_pattern(database),
        _escape_like_pattern(prefix) + "%",
        exclude,
    )


def _escape_like_pattern(text: str) -> str:
    return text.translate(str.maketrans({"\\": r"\\", "%": r"\%", "_": r"\_"}))


def _most_frequent_first() -> list[Column]:
    return [desc("row_count"), asc_nulls_last("column_value")]
