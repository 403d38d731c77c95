"""Flatten nested XML and JSON transaction documents using the paths configured for each feed."""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.parsing import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    parse_as,
    read_utc_time,
)
from tallyhouse.sources import json_format, xml_format
from tallyhouse.sources.feeds import HEADER_COLUMNS, ITEM_COLUMNS, DocumentFeed

LINE_COLUMNS = (
    "source_file",
    "txn_pos",
    "item_pos",
    *HEADER_COLUMNS,
    *ITEM_COLUMNS,
    "loaded_at",
)
LINE_TYPES = {
    "payment_amount": AMOUNT_TYPE,
    "quantity": LongType(),
    "unit_price": PRICE_TYPE,
}

_FORMATS = {"xml": xml_format, "json": json_format}

PathSegments = tuple[str, ...]


class DocumentReader:
    """Reads the raw table of one document feed."""

    def __init__(self, feed: DocumentFeed):
        self.feed = feed
        self._format = _FORMATS[feed.format]
        self._document = self._format.parse(
            col(feed.text_column), build_nested_schema(feed)
        )
        self._header = self._values("_transaction", HEADER_COLUMNS)
        self._item = self._values("_item", ITEM_COLUMNS)
        self._typed = typed_line_columns()

    @classmethod
    @lru_cache
    def of(cls, feed: DocumentFeed) -> Self:
        """Return a cached reader, to avoid rebuilding its expressions for every micro-batch."""
        return cls(feed)

    def describe(self, documents: DataFrame) -> DataFrame:
        """Add each file's ``status`` and, for loadable files, the envelope metadata."""
        feed = self.feed
        is_parsed = col("_document").isNotNull()
        envelope = self._format.parse(col(feed.text_column), _envelope_schema(feed))
        # The generator blocks predicate pushdown, which would parse each document a second time.
        parsed = explode_outer(array(when(feed.takes_file(), envelope)))
        status = (
            when(is_parsed, "LOADED")
            .when(feed.takes_file(), "REJECTED")
            .otherwise("SKIPPED")
        )
        count = coalesce(
            array_size(_get_nested_field("_document", feed.transactions)), lit(0)
        )
        return documents.withColumn("_document", parsed).select(
            *documents.columns,
            status.alias("status"),
            self._text("_document", feed.client_label).alias("client_label"),
            read_utc_time(self._text("_document", feed.batch_time)).alias("batch_time"),
            when(is_parsed, count).cast("bigint").alias("transaction_count"),
        )

    def envelopes(self, documents: DataFrame) -> DataFrame:
        """Return the :meth:`describe` metadata of each readable document, without its raw text."""
        readable = self.describe(documents).where(col("status") == "LOADED")
        return readable.drop(self.feed.text_column, "status")

    def contents(self, documents: DataFrame) -> DataFrame:
        """Return a typed row per line item, plus a row with null positions per unreadable document.

        Both come from a single parse, so staging can quarantine in the same pass. Each level is
        projected to scalars before the next is exploded, so arrays are not copied into every row.
        """
        feed = self.feed
        file_columns = ("source_file", "loaded_at")
        parsed = documents.where(feed.takes_file()).select(
            *file_columns, self._document.alias("_document")
        )
        transactions = parsed.select(
            *file_columns,
            isnull("_document").alias("_is_unreadable"),
            _get_nested_field("_document", feed.transactions).alias("_transactions"),
        ).select(
            "*", posexplode_outer("_transactions").alias("_txn_index", "_transaction")
        )
        headers = transactions.select(
            *file_columns,
            "_is_unreadable",
            (col("_txn_index") + 1).alias("txn_pos"),
            *self._header,
            _get_nested_field("_transaction", feed.items).alias("_items"),
        )
        items = headers.select(
            "*", posexplode_outer("_items").alias("_item_index", "_item")
        )
        items = items.select(
            "*", (col("_item_index") + 1).alias("item_pos"), *self._item
        )
        presence_columns = ["item_pos"] if feed.keep_empty_items else ITEM_COLUMNS
        filtered = items.where(
            col("_is_unreadable") | coalesce(*presence_columns).isNotNull()
        )
        return filtered.select(*self._typed)

    def lines(self, documents: DataFrame) -> DataFrame:
        """Return the typed line items of readable documents, preserving signs and duplicates."""
        return self.contents(documents).where(is_line_item())

    def _text(self, struct_column: str, path: str) -> Column:
        return self._format.leaf_text(_get_nested_field(struct_column, path), path)

    def _values(self, struct_column: str, columns: Sequence[str]) -> list[Column]:
        return [
            self.feed.mapping[name]
            .apply(lambda path: self._text(struct_column, path))
            .alias(name)
            for name in columns
        ]


def build_nested_schema(feed: DocumentFeed) -> StructType:
    """Build a schema containing only the feed's configured paths, with string leaves."""
    items = {
        _split_path(feed.items): ArrayType(
            _build_nested_type(_string_leaf_types(feed.paths(ITEM_COLUMNS)))
        )
    }
    return _document_schema(
        feed, _string_leaf_types(feed.paths(HEADER_COLUMNS)) | items
    )


def typed_line_columns() -> list[Column]:
    """Return the line item columns, with numeric fields parsed from strings."""
    types = dict.fromkeys(LINE_COLUMNS, StringType()) | LINE_TYPES
    return [parse_as(name, data_type).alias(name) for name, data_type in types.items()]


def is_line_item() -> Column:
    """Whether a :meth:`DocumentReader.contents` row is a line item, not an unreadable document."""
    return col("item_pos").isNotNull()


def _envelope_schema(feed: DocumentFeed) -> StructType:
    """Build a minimal schema for reading the envelope and counting transactions.

    The parser still checks the syntax of skipped fields, but far faster than it extracts them.
    """
    return _document_schema(feed, _string_leaf_types(feed.paths(["transaction_id"])))


def _document_schema(
    feed: DocumentFeed, transaction_fields: Mapping[PathSegments, DataType]
) -> StructType:
    transactions = {
        _split_path(feed.transactions): ArrayType(
            _build_nested_type(transaction_fields)
        )
    }
    return _build_nested_type(
        _string_leaf_types([feed.client_label, feed.batch_time]) | transactions
    )


def _split_path(path: str) -> PathSegments:
    return tuple(path.split("/"))


def _string_leaf_types(paths: Iterable[str]) -> dict[PathSegments, DataType]:
    return dict.fromkeys(map(_split_path, paths), StringType())


def _get_nested_field(struct_column: str, path: str) -> Column:
    return col(".".join(map(quoted, (struct_column, *_split_path(path)))))


def _build_nested_type(leaf_types: Mapping[PathSegments, DataType]) -> DataType:
    if () in leaf_types:
        if len(leaf_types) > 1:
            raise ValueError(
                f"A path also leads to others; end it in /{xml_format.VALUE_TAG}."
            )
        return leaf_types[()]
    children: dict[str, dict[PathSegments, DataType]] = {}
    for segments, data_type in leaf_types.items():
        children.setdefault(segments[0], {})[segments[1:]] = data_type
    return StructType(
        [
            StructField(name, _build_nested_type(subtree))
            for name, subtree in children.items()
        ]
    )
