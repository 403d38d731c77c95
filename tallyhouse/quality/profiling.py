"""Data profiling for raw CSV tables before they are cleaned in staging."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import named, concat_true_flag_names
from tallyhouse.functions.text import is_blank
from tallyhouse.models.staging import RawReader
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.union import union_by_name
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.feeds import RECORD_COLUMNS, Clients, CsvFeed

# Returns all clients' cleaned records of a given kind.
RecordReader = Callable[[str], DataFrame]

# A HyperLogLog sketch with 2**14 registers uses at most 16 KiB and has about 0.8% relative error.
SKETCH_BITS = 14

KEY_ANOMALIES = ("blank_key", "duplicate_key")

# Additional anomalies per feed kind, as SQL predicates on the cleaned records.
VALUE_ANOMALIES = {
    "customers": {"invalid_email": "NOT is_email_valid"},
    "orders": {"missing_date": "order_date IS NULL", "unknown_customer": "is_orphan"},
    "products": {"invalid_price": "NOT is_price_valid"},
    "payments": {"negative_amount": "has_negative_amt", "unknown_order": "is_orphan"},
}
_PARENT_KIND = {"orders": "customers", "payments": "orders"}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's max length and row, null and estimated distinct counts in one scan."""

    def build_profile(name: str) -> Column:
        value = named(name)
        # Hash the value first because HLL sketches ignore empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


def profile_sources(clients: Clients, read_raw: RawReader) -> DataFrame:
    """Run :func:`profile_columns` on the business columns of every raw CSV table."""
    return union_by_name(
        profile_columns(read_raw(feed), feed.columns).select(
            lit(feed.table).alias("source_table"), "*"
        )
        for feed in clients.csv_feeds()
    )


def count_source_anomalies(clients: Clients, read_records: RecordReader) -> DataFrame:
    """Count the affected records for each raw CSV table and applicable anomaly type."""
    kinds = _get_configured_kinds(clients)
    flagged_dfs = [_flag_anomalies(clients, kind, read_records) for kind in kinds]
    combined_df = union_by_name(flagged_dfs, fill_missing=True)
    flag_columns = [name for kind in kinds for name in VALUE_ANOMALIES[kind]]

    key_counts = combined_df.groupBy("source_table", "key").agg(
        count("*").alias("records"),
        *(count_if(name).alias(name) for name in flag_columns),
    )
    record_count = col("records")
    is_blank_key = is_blank("key")
    table_counts = key_counts.groupBy("source_table").agg(
        F.sum(record_count).alias("total_records"),
        F.sum(when(is_blank_key, record_count)).alias("blank_key"),
        F.sum(when(~is_blank_key, record_count - 1)).alias("duplicate_key"),
        *(F.sum(name).alias(name) for name in flag_columns),
    )
    counts = table_counts.unpivot(
        ["source_table", "total_records"], None, "anomaly", "record_count"
    )

    applicable_df = create_literal_df(
        combined_df.sparkSession,
        [
            (feed.table, anomaly)
            for feed in clients.feeds(*kinds)
            for anomaly in (*KEY_ANOMALIES, *VALUE_ANOMALIES[feed.kind])
        ],
        "source_table string, anomaly string",
    )
    return applicable_df.join(counts, applicable_df.columns, "left").select(
        *applicable_df.columns,
        *(or_zero(name).alias(name) for name in ("record_count", "total_records")),
    )


def conflicting_records(clients: Clients, read_raw: RawReader) -> DataFrame:
    """Find duplicate keys with conflicting values and list the columns that differ.

    Staging silently keeps the first record per key, so this surfaces corrections dropped during
    deduplication. Source columns are compared as trimmed strings. A column conflicts if its min
    and max differ, or if it contains both null and non-null values.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return (is_partly_null | (F.min(name) != F.max(name))).alias(name)

    def compare_records(feed: CsvFeed) -> DataFrame:
        key = (
            feed.mapping[RECORD_COLUMNS[feed.kind][0]].apply(trim).alias("natural_key")
        )
        trimmed = read_raw(feed).select(
            key, *(trim(name).alias(name) for name in feed.columns)
        )
        grouped = trimmed.where(~is_blank("natural_key")).groupBy("natural_key")
        return grouped.agg(
            count("*").alias("record_count"), *map(has_conflict, feed.columns)
        ).select(
            lit(feed.table).alias("source_table"),
            "natural_key",
            "record_count",
            concat_true_flag_names(feed.columns).alias("differing_columns"),
        )

    comparison_df = union_by_name(map(compare_records, clients.feeds(*RECORD_COLUMNS)))
    return comparison_df.dropna(subset=["differing_columns"])


def _get_configured_kinds(clients: Clients) -> list[str]:
    return [kind for kind in RECORD_COLUMNS if clients.feeds(kind)]


def _flag_anomalies(
    clients: Clients, kind: str, read_records: RecordReader
) -> DataFrame:
    records = read_records(kind)
    if parent_kind := _PARENT_KIND.get(kind):
        foreign_key = RECORD_COLUMNS[parent_kind][0]
        parent_keys = read_records(parent_kind).select("client_id", foreign_key)
        lookup_df = parent_keys.distinct().withColumn("has_parent", lit(True))
        is_orphan = ~is_blank(foreign_key) & col("has_parent").isNull()
        records = lookup(records, lookup_df, parent_keys.columns).withColumn(
            "is_orphan", is_orphan
        )
    return records.select(
        clients.table(kind),
        col(RECORD_COLUMNS[kind][0]).alias("key"),
        *(
            expr(condition).alias(name)
            for name, condition in VALUE_ANOMALIES[kind].items()
        ),
    )
