"""Client feed definitions and their source-to-warehouse column mappings.

All client-specific settings are configured in TOML (see ``clients.toml``), so the code from
staging onwards is shared and onboarding a client requires no code changes.
"""

import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from importlib.resources import files
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    substring_index,
    translate,
    try_to_date,
    when,
)

from tallyhouse.functions import text
from tallyhouse.functions.columns import quoted

# Warehouse columns for each kind of CSV feed; the first is the natural key.
RECORD_COLUMNS = {
    "customers": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "loyalty_tier",
        "signup_source",
        "is_active",
    ),
    "orders": ("order_id", "customer_id", "order_date", "order_status", "channel"),
    "products": (
        "sku",
        "product_name",
        "category",
        "unit_price",
        "currency",
        "is_active",
    ),
    "payments": (
        "payment_id",
        "order_id",
        "payment_method",
        "amount",
        "currency",
        "status",
    ),
}

# Columns that a document feed extracts from each transaction header and from each line item. A
# "sales" CSV feed has both sets in one record per item.
HEADER_COLUMNS = (
    "transaction_id",
    "order_id",
    "order_date",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "payment_method",
    "payment_amount",
)
ITEM_COLUMNS = ("sku", "description", "quantity", "unit_price")

# Metadata columns added to each CSV line during landing. Feeds cannot use these reserved names.
LANDING_COLUMNS = (
    "target_table",
    "source_file",
    "row_seq",
    "loaded_at",
    "line",
    "reason",
)

# Arrival-order sort keys for CSV records and transaction lines. They are unique within a client.
RECORD_ARRIVAL_ORDER = ("loaded_at", "source_file", "row_seq")
LINE_ARRIVAL_ORDER = ("loaded_at", "source_file", "txn_pos", "item_pos")


@dataclass(frozen=True)
class MappingRule:
    """Transformations that derive one warehouse column as a string, applied in the order listed.

    Attributes:
        source: Columns or paths to read; the first non-null value is used.
        blank_as_null: Convert blank strings to null.
        strip_note: Remove a free-text note that follows the value.
        word: Keep one space-separated word, indexed from 1 or from the end (-1).
        date_format: Parse a date with this Spark pattern and format it as ``yyyy-MM-dd``.
        decimal_comma: Convert ``1.234,50`` to ``1234.50``.
        thousands: Allow periods as thousands separators with ``decimal_comma``; if false, they
            make the number unparseable.
        values: Case-insensitive value mapping; unmapped values become null.
        default: Fallback value for a blank result.
    """

    source: Sequence[str]
    blank_as_null: bool = False
    strip_note: bool = False
    word: int | None = None
    date_format: str | None = None
    decimal_comma: bool = False
    thousands: bool = True
    values: Mapping[str, str] = field(default_factory=dict)
    default: str | None = None

    @classmethod
    def declared(cls, column: str, config: str | list | dict) -> Self:
        """Build a rule from its config: a source, a list of sources or a table of options."""
        options = dict(config) if isinstance(config, dict) else {"source": config}
        source = options.pop("source", column)
        return cls([source] if isinstance(source, str) else source, **options)

    def apply(self, read_source: Callable[[str], Column]) -> Column:
        """Build the column expression; ``read_source`` resolves a source to a string column."""
        value = coalesce(*map(read_source, self.source), lit(None).cast("string"))
        if self.blank_as_null:
            value = when(~text.is_blank(value), value)
        if self.strip_note:
            value = text.strip_note(value)
        if self.word:
            value = text.word(value, self.word)
        if self.date_format:
            value = try_to_date(value, self.date_format).cast("string")
        if self.decimal_comma:
            value = translate(value, ",.", "." if self.thousands else ".,")
        if self.values:
            value = text.map_values(value, self.values, ignore_case=True)
        if self.default is not None:
            value = when(text.is_blank(value), self.default).otherwise(value)
        return value


@dataclass(frozen=True, kw_only=True, eq=False)
class Feed:
    """The file pattern, raw table and column mapping for one kind of data from one client."""

    client_id: str
    kind: str
    table: str
    files: str
    mapping: Mapping[str, MappingRule]

    def takes_name(self) -> Column:
        """Whether the basename of ``source_file`` matches this feed's glob pattern."""
        return text.matches_glob(substring_index("source_file", "/", -1), self.files)

    def takes_file(self) -> Column:
        """Whether ``source_file``, assumed to be this client's, ends with the feed's pattern."""
        return text.matches_glob("source_file", "*" + self.files.lstrip("*"))


@dataclass(frozen=True, kw_only=True, eq=False)
class CsvFeed(Feed):
    """A feed with one record per line. The raw table stores every field as a string."""

    columns: Sequence[str]
    separator: str = ","
    leading_lines: int = 2

    def __post_init__(self):
        sources = {name for rule in self.mapping.values() for name in rule.source}
        if unknown := sorted(sources - set(self.columns)):
            raise ValueError(
                f"The mapping of {self.table} reads unknown columns {unknown}."
            )
        if invalid := [
            n
            for n in self.columns
            if n in LANDING_COLUMNS or n != text.sanitize_column_name(n)
        ]:
            raise ValueError(
                f"Give the columns {invalid} of {self.table} other, plain names."
            )
        if len(self.separator) != 1 or self.separator in ' "':
            raise ValueError(
                f"{self.separator!r} cannot separate the fields of {self.table}."
            )

    @property
    def schema(self) -> str:
        return raw_record_schema(self.columns)


@dataclass(frozen=True, kw_only=True, eq=False)
class DocumentFeed(Feed):
    """A feed of nested transactions and line items. The raw table stores each file's full text.

    ``client_label``, ``batch_time`` and ``transactions`` are paths relative to the document root
    (in XML, the element named by ``root``). ``items`` and header paths are relative to a
    transaction, and item paths to an item. ``expected_label`` is the value expected at
    ``client_label`` for this client.
    """

    format: str
    client_label: str
    batch_time: str
    transactions: str
    items: str
    root: str | None = None
    expected_label: str | None = None
    keep_empty_items: bool = False

    def __post_init__(self):
        if self.format not in ("xml", "json"):
            raise ValueError(f"The format of {self.table} must be 'xml' or 'json'.")

    @property
    def text_column(self) -> str:
        return f"raw_{self.format}"

    @property
    def schema(self) -> str:
        return f"source_file string, {self.text_column} string, loaded_at timestamp_ntz"

    def paths(self, columns: Sequence[str]) -> list[str]:
        """Return the source paths of the given warehouse columns."""
        return [path for name in columns for path in self.mapping[name].source]


@dataclass(frozen=True)
class Client:
    id: str
    key: int
    name: str
    source_folder: str | None = None
    feeds: Sequence[Feed] = ()

    @property
    def is_active(self) -> bool:
        return bool(self.feeds)


@dataclass(frozen=True)
class Clients:
    """All clients of a warehouse."""

    members: Sequence[Client]

    def __post_init__(self):
        keys = [client.key for client in self]
        tables = [feed.table for feed in self.feeds()]
        if len(set(keys)) < len(keys) or len(set(tables)) < len(tables):
            raise ValueError(
                "Each client needs a key, and each feed a raw table, of its own."
            )

    @classmethod
    def from_toml(cls, toml_text: str) -> Self:
        return cls([_client(*entry) for entry in tomllib.loads(toml_text).items()])

    @classmethod
    @cache
    def packaged(cls, file_name: str) -> Self:
        """Load a registry from a TOML file bundled with this package."""
        return cls.from_toml((files(__package__) / file_name).read_text())

    @classmethod
    def default(cls) -> Self:
        return cls.packaged("clients.toml")

    def __iter__(self) -> Iterator[Client]:
        return iter(self.members)

    def updated(self, other: Self) -> Self:
        """Return a new registry with the clients from ``other`` upserted by id."""
        return type(self)(
            list({client.id: client for client in (*self, *other)}.values())
        )

    def only(self, *ids: str) -> Self:
        return type(self)([client for client in self if client.id in ids])

    def feeds(self, *kinds: str) -> list[Feed]:
        """Return the feeds of the given kinds, or all feeds if no kind is given."""
        return [
            feed
            for client in self
            for feed in client.feeds
            if not kinds or feed.kind in kinds
        ]

    def csv_feeds(self) -> list[CsvFeed]:
        return self.feeds(*RECORD_COLUMNS, "sales")

    def feed(self, table: str) -> Feed:
        """Look up a feed by its raw table name."""
        return {feed.table: feed for feed in self.feeds()}[table]

    def delivering(self, kind: str) -> Self:
        """Return the clients that have a feed of this kind."""
        return self.only(*(feed.client_id for feed in self.feeds(kind)))

    def delivers(self, kind: str) -> Column:
        """Whether the row's client has a feed of this kind."""
        return col("client_id").isin([client.id for client in self.delivering(kind)])

    def table(self, kind: str) -> Column:
        """Map ``client_id`` to the ``source_table`` of that client's feed of this kind."""
        tables = {feed.client_id: feed.table for feed in self.feeds(kind)}
        return text.map_values("client_id", tables).alias("source_table")

    def owner(self) -> Column:
        """Return the id of the client whose ``source_folder`` contains ``source_file``, or null."""
        ids_by_prefix = {
            f"{c.source_folder.strip('/')}/": c.id for c in self if c.source_folder
        }
        longest_first = sorted(ids_by_prefix, key=len, reverse=True)
        cases = (
            when(col("source_file").startswith(prefix), ids_by_prefix[prefix])
            for prefix in longest_first
        )
        return coalesce(*cases, lit(None).cast("string"))

    def key(self) -> Column:
        """Map ``client_id`` to ``client_key``."""
        keys = {client.id: client.key for client in self}
        return text.map_values("client_id", keys).cast("bigint").alias("client_key")

    def name(self) -> Column:
        """Map ``client_id`` to ``client_name``."""
        names = {client.id: client.name for client in self}
        return text.map_values("client_id", names).alias("client_name")


def raw_record_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema of a raw CSV table: ``columns`` as strings, then lineage columns."""
    fields = ", ".join(f"{quoted(name)} string" for name in columns)
    return f"{fields}, source_file string, loaded_at timestamp_ntz, row_seq bigint"


def _client(client_id: str, config: dict) -> Client:
    settings = {
        name: value for name, value in config.items() if not isinstance(value, dict)
    }
    feeds = [
        _parse_feed(client_id, kind, config[kind])
        for kind in config
        if kind not in settings
    ]
    return Client(client_id, feeds=feeds, **settings)


def _parse_feed(client_id: str, kind: str, config: dict) -> Feed:
    if kind == "transactions":
        feed_type, target_columns = DocumentFeed, HEADER_COLUMNS + ITEM_COLUMNS
    elif kind == "sales":
        feed_type, target_columns = CsvFeed, HEADER_COLUMNS + ITEM_COLUMNS
    elif kind in RECORD_COLUMNS:
        feed_type, target_columns = CsvFeed, RECORD_COLUMNS[kind]
    else:
        raise ValueError(
            f"Client {client_id} declares a feed of the unknown kind {kind!r}."
        )

    overrides = config.get("mapping", {})
    if unknown := overrides.keys() - target_columns:
        raise ValueError(f"The warehouse has no {kind} columns {sorted(unknown)}.")
    defaults = {
        name: [name] if name in config.get("columns", ()) else []
        for name in target_columns
    }
    mapping = {
        name: MappingRule.declared(name, rule)
        for name, rule in (defaults | overrides).items()
    }
    return feed_type(client_id=client_id, kind=kind, **(config | {"mapping": mapping}))
