"""Inbound files awaiting ingestion, stored either in a folder or inline in a table."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.runtime import materialize
from tallyhouse.sources import folders
from tallyhouse.sources.feeds import Clients

CSV_DELIVERIES_TABLE = "csv_deliveries"
CSV_DELIVERIES_SCHEMA = "source_file string, target_table string, raw_csv string, delivered_at timestamp_ntz"
INBOUND_FILES_TABLE = "inbound_files"
INBOUND_FILES_SCHEMA = "source_file string, raw_text string, delivered_at timestamp_ntz"

_OPTIONAL_COLUMNS = ("file_version", "client_id", "set_aside")
_FILE_COLUMNS = ("source_file", "target_table", "delivered_at")
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Delivery(ABC):
    """A listing of ``files`` with ``source_file``, ``target_table`` and ``delivered_at`` columns.

    ``has_text`` is false for a file that is listed but whose content never arrived. Optional
    columns are ``file_version`` (changes with the content), ``client_id`` (the owner of the
    file's folder) and ``set_aside`` (the status of a file that must not be loaded).
    """

    files: DataFrame

    def __post_init__(self):
        if missing := [
            name for name in _OPTIONAL_COLUMNS if name not in self.files.columns
        ]:
            null_columns = dict.fromkeys(missing, lit(None).cast("string"))
            object.__setattr__(self, "files", self.files.withColumns(null_columns))

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of the delivery with ``transform`` applied to its file listing."""
        return replace(self, files=transform(self.files))

    def where(self, condition: Column) -> Self:
        return self.narrowed(lambda files: files.where(condition))

    @abstractmethod
    def texts(self) -> DataFrame:
        """Return the file listing with each file's full content in ``text``."""

    def lines(self) -> DataFrame:
        """Return one row per ``line`` of each file, with its 1-based number in ``row_seq``."""
        exploded_lines = posexplode(split("text", r"\r?\n")).alias("index", "line")
        row_seq = (col("first_line") + col("index")).cast("bigint")
        without_bom = when(
            row_seq == 1, regexp_replace("line", f"^{_BYTE_ORDER_MARK}", "")
        )
        lines = self._line_runs().select(*_FILE_COLUMNS, "first_line", exploded_lines)
        return lines.select(
            *_FILE_COLUMNS,
            row_seq.alias("row_seq"),
            coalesce(without_bom, "line").alias("line"),
        )

    def _line_runs(self) -> DataFrame:
        return self.texts().withColumn("first_line", lit(1))


@dataclass(frozen=True)
class TableDelivery(Delivery):
    """Files whose content is stored inline in a ``text`` column, such as those from a queue."""

    @classmethod
    def of_csv(cls, deliveries: DataFrame, repeats: bool = True) -> Self:
        """Build a delivery from :data:`CSV_DELIVERIES_SCHEMA` rows, keeping each file's first copy.

        If paths are unique, pass ``repeats=False`` to skip deduplication and avoid shuffling
        the file contents.
        """
        files = deliveries.select(*_FILE_COLUMNS, *_inline_text_columns(col("raw_csv")))
        order_by = [desc("has_text"), "delivered_at", "file_version"]
        return cls(
            deduplicate(files, ["source_file", "target_table"], order_by)
            if repeats
            else files
        )

    @classmethod
    def of_inbox(cls, inbox: DataFrame, clients: Clients) -> Self:
        """Build a delivery from an :data:`INBOUND_FILES_SCHEMA` table with one row per path.

        Files are routed by path alone, as in :meth:`FolderDelivery.found_in`.
        """
        files = inbox.select(
            "source_file", "delivered_at", *_inline_text_columns(col("raw_text"))
        )
        return cls(_with_routing_columns(files, clients))

    def texts(self) -> DataFrame:
        return self.files


@dataclass(frozen=True)
class FolderDelivery(Delivery):
    """UTF-8 files under ``folder``, listed with their relative path ``stored_as`` and ``size``.

    Lines are read in splits of ``split_bytes``, so a large CSV file is processed in parallel.
    """

    folder: str
    split_bytes: int = 32 << 20

    @classmethod
    def found_in(
        cls, spark: SparkSession, folder: str, clients: Clients, delivered_at: datetime
    ) -> Self:
        """Build a delivery from all files under the root of the clients' ``source_folder``s.

        Each file is routed by name to a feed of the client that owns its folder. A file that
        matches only another client's feed is flagged as ``MISFILED``.
        """
        files = materialize(folders.list_files(spark, folder)).withColumns(
            {
                "source_file": col("stored_as"),
                "delivered_at": timestamp_ntz_literal(delivered_at),
                "has_text": lit(True),
                "file_version": concat_ws("@", "size", "modified_ns"),
            }
        )
        return cls(_with_routing_columns(files, clients), folder)

    def texts(self) -> DataFrame:
        return folders.read_whole_files(self.files, self.folder)

    def _line_runs(self) -> DataFrame:
        return folders.read_file_splits(
            self.files.where("has_text"), self.folder, self.split_bytes
        )


def _inline_text_columns(text: Column) -> list[Column]:
    version = F.hex(xxhash64(text)).alias("file_version")
    return [text.isNotNull().alias("has_text"), version, text.alias("text")]


def _with_routing_columns(files: DataFrame, clients: Clients) -> DataFrame:
    """Add the client, target table and misfiled status derived from ``source_file``."""
    feeds = clients.feeds()
    targets = [
        when((col("client_id") == feed.client_id) & feed.takes_name(), feed.table)
        for feed in feeds
    ]
    is_misfiled = isnull("target_table") & any_of(feed.takes_name() for feed in feeds)
    return (
        files.withColumn("client_id", clients.owner())
        .withColumn("target_table", coalesce(*targets))
        .withColumn("set_aside", when(is_misfiled, "MISFILED"))
    )
