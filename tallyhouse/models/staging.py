"""Staging: conform all clients' rows to one typed schema, keeping the earliest row per key."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, trim, when

from tallyhouse.functions.arithmetic import safe_abs
from tallyhouse.functions.columns import any_of, is_true
from tallyhouse.functions.parsing import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    read_date,
    read_decimal,
    read_flag,
)
from tallyhouse.functions.text import ascii_upper, is_blank, is_email
from tallyhouse.operators.dedup import deduplicate, flag_duplicates
from tallyhouse.operators.union import union_by_name
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.documents import (
    DocumentReader,
    is_line_item,
    typed_line_columns,
)
from tallyhouse.sources.feeds import (
    LINE_ARRIVAL_ORDER,
    RECORD_ARRIVAL_ORDER,
    RECORD_COLUMNS,
    CsvFeed,
    DocumentFeed,
    Feed,
    raw_record_schema,
)

# Reads the raw table of a feed, as a batch or as a stream.
RawReader = Callable[[Feed], DataFrame]

LINE_DEDUP_COLUMNS = (
    "client_id",
    "transaction_id",
    "customer_id",
    "order_id",
    "sku",
    "quantity",
    "unit_price",
)
STAGED_LINE_COLUMNS = (
    *LINE_DEDUP_COLUMNS,
    "order_date",
    "first_name",
    "last_name",
    "email",
    "payment_method",
    "payment_amount",
    "source_file",
    "txn_pos",
    "item_pos",
    "loaded_at",
)


def read_mapped_records(feeds: Sequence[CsvFeed], read_raw: RawReader) -> DataFrame:
    """Read feeds of one kind and map their records to warehouse columns as trimmed strings."""
    return union_by_name(
        read_raw(feed).select(*_mapped_columns(feed)) for feed in feeds
    )


def read_cleaned_records(feeds: Sequence[CsvFeed], read_raw: RawReader) -> DataFrame:
    """Parse and validate the output of :func:`read_mapped_records`, keeping duplicates."""
    return read_mapped_records(feeds, read_raw).select(*_cleaned_columns(feeds[0].kind))


def create_empty_records(spark: SparkSession, kind: str) -> DataFrame:
    """Create an empty DataFrame with the :func:`read_cleaned_records` schema.

    Used for a record kind that no client delivers.
    """
    empty_df = create_literal_df(
        spark, [], raw_record_schema(["client_id", *RECORD_COLUMNS[kind]])
    )
    return empty_df.select(*_cleaned_columns(kind))


def get_earliest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the record that arrived first for each client and natural key."""
    return deduplicate(records, ["client_id", key], RECORD_ARRIVAL_ORDER)


def drop_source_position(records: DataFrame) -> DataFrame:
    """Drop the source file and row number, needed only to rank records in a later update."""
    return records.drop("source_file", "row_seq")


def order_rejection_rules() -> dict[str, Column]:
    """Return the conditions that exclude a cleaned order record from staging, by flag name."""
    return {
        "has_missing_date": col("order_date").isNull(),
        "has_missing_customer": is_blank("customer_id"),
    }


def filter_valid_orders(earliest_orders: DataFrame) -> DataFrame:
    """Keep the orders whose earliest record has a date and a customer."""
    return earliest_orders.where(~any_of(order_rejection_rules().values()))


def judged_orders(records: DataFrame) -> DataFrame:
    """Add ``is_rejected`` and a flag for each staging rejection reason to every order record."""
    rules = order_rejection_rules()
    flagged = flag_duplicates(
        records, ["client_id", "order_id"], RECORD_ARRIVAL_ORDER
    ).withColumns(rules)
    return flagged.withColumn("is_rejected", any_of(map(col, ["is_duplicate", *rules])))


def document_contents(feeds: Sequence[DocumentFeed], read_raw: RawReader) -> DataFrame:
    """Return the line items and unreadable documents of all clients."""
    return union_by_name(
        DocumentReader.of(feed).contents(read_raw(feed)).select(_client_id(feed), "*")
        for feed in feeds
    )


def sales_lines(feeds: Sequence[CsvFeed], read_raw: RawReader) -> DataFrame:
    """Read line items from CSV feeds, with the same schema as :func:`document_contents`."""
    positions = {"txn_pos": col("row_seq").cast("int"), "item_pos": lit(1)}
    return (
        read_mapped_records(feeds, read_raw)
        .withColumns(positions)
        .select("client_id", *typed_line_columns())
    )


def document_batches(feeds: Sequence[DocumentFeed], read_raw: RawReader) -> DataFrame:
    """Return one row of envelope metadata per readable document, across all clients."""
    return union_by_name(
        DocumentReader.of(feed).envelopes(read_raw(feed)).select(_client_id(feed), "*")
        for feed in feeds
    )


def filter_lines_with_transaction_id(contents: DataFrame) -> DataFrame:
    """Keep the line items with a non-blank transaction id."""
    return contents.where(~is_blank("transaction_id")).select(*STAGED_LINE_COLUMNS)


def with_rejection_reason(contents: DataFrame) -> DataFrame:
    """Add a ``reason`` to the unreadable documents and to the lines without a transaction id."""
    reason = when(is_line_item(), "no_transaction_id").otherwise("unreadable_document")
    return contents.withColumn("reason", when(is_blank("transaction_id"), reason))


def line_dedup_key() -> list[Column]:
    """Return the line deduplication key, ignoring the quantity's sign as a resend may flip it."""
    return [
        safe_abs(name) if name == "quantity" else col(name)
        for name in LINE_DEDUP_COLUMNS
    ]


def content_dedup_key() -> list[Column]:
    """Extend :func:`line_dedup_key` so that every row with a rejection ``reason`` is unique."""
    return [*line_dedup_key(), when(isnotnull("reason"), struct(*LINE_ARRIVAL_ORDER))]


def deduplicate_lines(contents: DataFrame) -> DataFrame:
    """Deduplicate lines with a transaction id, keeping the earliest and preserving signs."""
    return deduplicate(
        filter_lines_with_transaction_id(contents), line_dedup_key(), LINE_ARRIVAL_ORDER
    )


def stage_lines(contents: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_lines` and convert quantities to absolute values."""
    return with_positive_quantity(deduplicate_lines(contents))


def with_positive_quantity(lines: DataFrame) -> DataFrame:
    return lines.withColumn("quantity", safe_abs("quantity"))


def stage_lines_with_rejects(contents: DataFrame) -> DataFrame:
    """Return the :func:`stage_lines` rows and all rejects with their ``reason``, in one pass."""
    is_rejected = isnotnull("reason")
    flagged = with_rejection_reason(contents.select(*STAGED_LINE_COLUMNS))
    deduplicated = deduplicate(flagged, content_dedup_key(), LINE_ARRIVAL_ORDER)
    quantity = when(is_rejected, col("quantity")).otherwise(safe_abs("quantity"))
    return deduplicated.withColumn("quantity", quantity)


def has_status(*statuses: str) -> Column:
    """Check whether a payment's status, ignoring case, is one of the upper-case ``statuses``."""
    return ascii_upper("status").isin(*statuses)


def _client_id(feed: Feed) -> Column:
    return lit(feed.client_id).alias("client_id")


@lru_cache
def _mapped_columns(feed: CsvFeed) -> tuple[Column, ...]:
    string_cols = [rule.apply(trim).alias(name) for name, rule in feed.mapping.items()]
    return _client_id(feed), *string_cols, *map(col, RECORD_ARRIVAL_ORDER)


@lru_cache
def _cleaned_columns(kind: str) -> tuple[Column, ...]:
    string_cols = {name: col(name) for name in ("client_id", *RECORD_COLUMNS[kind])}
    typed_cols = {
        name: value.alias(name) for name, value in _TYPED_COLUMNS[kind]().items()
    }
    return *(string_cols | typed_cols).values(), *map(col, RECORD_ARRIVAL_ORDER)


def _typed_customer_columns() -> dict[str, Column]:
    return {"is_active": read_flag("is_active"), "is_email_valid": is_email("email")}


def _typed_order_columns() -> dict[str, Column]:
    return {"order_date": read_date("order_date")}


def _typed_product_columns() -> dict[str, Column]:
    price = read_decimal("unit_price", PRICE_TYPE)
    return {
        "unit_price": price,
        "is_active": read_flag("is_active"),
        "is_price_valid": is_true(price > 0),
    }


def _typed_payment_columns() -> dict[str, Column]:
    amount = read_decimal("amount", AMOUNT_TYPE)
    is_exempt = has_status("REFUNDED") | ((amount == 0) & has_status("CANCELLED"))
    return {"amount": amount, "has_negative_amt": is_true((amount <= 0) & ~is_exempt)}


_TYPED_COLUMNS = {
    "customers": _typed_customer_columns,
    "orders": _typed_order_columns,
    "products": _typed_product_columns,
    "payments": _typed_payment_columns,
}
