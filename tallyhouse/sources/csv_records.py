"""Parse raw CSV lines into fields and assign a rejection reason to malformed lines.

Spark's CSV reader provides no line numbers and silently repairs invalid quoting, so malformed
records would load as valid. Fields are parsed with a regular expression instead.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    substr,
    transform,
    when,
)

from tallyhouse.functions.text import is_blank, map_values
from tallyhouse.sources.feeds import LANDING_COLUMNS, CsvFeed

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("NULL", "null", "")


def parse_records(lines: DataFrame, feeds: Sequence[CsvFeed]) -> DataFrame:
    """Parse numbered lines from the feeds' files into records.

    Valid records populate their feed's columns. Malformed records keep the raw ``line`` and get a
    ``reason`` of ``bad_quotes`` or ``field_count``. Leading and blank lines are skipped.
    """
    skip_rows = map_values(
        "target_table", {feed.table: feed.leading_lines for feed in feeds}
    )
    num_fields = map_values(
        "target_table", {feed.table: len(feed.columns) for feed in feeds}
    )
    records = lines.where((col("row_seq") > skip_rows) & ~is_blank("line"))

    fields = col("fields")
    reason = when(fields.isNull(), "bad_quotes").when(
        size(fields) != num_fields, "field_count"
    )
    parsed = records.withColumn(
        "fields", _split_by_feed_separator(feeds, _split)
    ).select(
        "target_table",
        "source_file",
        "row_seq",
        col("delivered_at").alias("loaded_at"),
        when(reason.isNull(), transform(fields, _clean_field)).alias("fields"),
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
    )
    return parsed.select(*LANDING_COLUMNS, *_map_columns_by_position(feeds))


def _map_columns_by_position(feeds: Sequence[CsvFeed]) -> list[Column]:
    """Return the union of all feeds' columns, each read from its position in the row's feed."""
    candidates: dict[str, list[Column]] = {}
    for feed in feeds:
        feed_fields = when(col("target_table") == feed.table, col("fields"))
        for index, name in enumerate(feed.columns):
            candidates.setdefault(name, []).append(feed_fields[index])
    return [coalesce(*values).alias(name) for name, values in candidates.items()]


def _split_by_feed_separator(
    feeds: Sequence[CsvFeed], split: Callable[[str], Column]
) -> Column:
    tables: dict[str, list[str]] = {}
    for feed in feeds:
        tables.setdefault(feed.separator, []).append(feed.table)
    target = col("target_table")
    return coalesce(
        *(when(target.isin(names), split(sep)) for sep, names in tables.items())
    )


def _split(separator: str) -> Column:
    """Split the line into raw fields; return null if a quoted field does not end with a quote."""
    sep = re.escape(separator)
    pattern = rf' *+("(?:[^"]++|"")*+"|[^"{sep}][^{sep}]*+|) *+{sep}'
    line = concat("line", lit(separator))
    return when(
        line.rlike(rf"\A(?:{pattern})++\z"), regexp_extract_all(line, lit(pattern), 1)
    )


def _clean_field(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    text = when(field.startswith('"'), unquoted).otherwise(rtrim(field))
    return when(~text.isin(*NULL_TOKENS), text)
