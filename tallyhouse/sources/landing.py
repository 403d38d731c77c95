"""Idempotent ingestion of delivered files into raw tables.

A load appends its raw rows, quarantined rows and load history in one atomic commit. An interrupted
load is therefore applied entirely or not at all, and the history determines which files to skip.

A file redelivered at the same path with new content is loaded only if none of its rows were loaded
before. Otherwise it is quarantined as ``CHANGED``, because raw rows are keyed by path and position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import is_true
from tallyhouse.functions.text import is_blank, map_values
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.union import union_by_name
from tallyhouse.runtime import materialize
from tallyhouse.sources.csv_records import parse_records
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.documents import DocumentReader
from tallyhouse.sources.feeds import LANDING_COLUMNS, CsvFeed, DocumentFeed
from tallyhouse.sources.store import Route, Rows, TableStore

CSV_HISTORY_TABLE = "csv_load_history"
CSV_QUARANTINE_TABLE = "csv_quarantine"
FILE_QUARANTINE_TABLE = "file_quarantine"

# Load history columns recorded for each CSV file and for each document.
CSV_HISTORY_COLUMNS = (
    "source_file",
    "target_table",
    "status",
    "rows_parsed",
    "rows_loaded",
    "rows_rejected",
    "first_error_line",
)
DOCUMENT_HISTORY_COLUMNS = (
    "source_file",
    "status",
    "client_label",
    "batch_time",
    "transaction_count",
    "loaded_at",
)

# File-level quarantine reason for each load status.
_QUARANTINE_REASONS = {
    "REJECTED": "unreadable",
    "MISFILED": "other_client",
    "CHANGED": "changed_after_load",
}
# Additional load history columns used to recognise redelivered files.
_TRACKING_COLUMNS = ("client_id", "file_version", "was_loadable")


def history_table_name(feed: DocumentFeed) -> str:
    return f"{feed.table}_load_history"


def quarantine_table(feed: DocumentFeed) -> str:
    return f"{feed.table}_quarantine"


def land_csv(delivery: Delivery, feeds: Sequence[CsvFeed], store: TableStore) -> None:
    """Append valid records from new files to their raw tables and quarantine invalid ones."""
    store.commit(append=csv_load(delivery, feeds, store))


def csv_load(
    delivery: Delivery, feeds: Sequence[CsvFeed], store: TableStore
) -> dict[str, Rows]:
    """Return the rows :func:`land_csv` appends to each table, without committing them."""
    delivery = _filter_unprocessed_files(
        delivery, store, CSV_HISTORY_TABLE, _is_loadable(feeds)
    )
    if delivery is None:
        return {}
    records = parse_records(delivery.where(_is_accepted()).lines(), feeds)
    routes = _build_raw_routes(feeds) | {
        CSV_QUARANTINE_TABLE: Route(isnotnull("reason"), LANDING_COLUMNS)
    }
    routed = store.split(records, routes)
    quarantined_files = delivery.files.where(isnotnull("set_aside")).select(
        "source_file",
        "file_version",
        col("delivered_at").alias("loaded_at"),
        map_values("set_aside", _QUARANTINE_REASONS).alias("reason"),
    )
    history = _build_csv_history(delivery.files, routed.rows)
    return {
        **routed.parts,
        CSV_HISTORY_TABLE: history,
        FILE_QUARANTINE_TABLE: quarantined_files,
    }


def read_valid_records(
    delivery: Delivery, feeds: Sequence[CsvFeed]
) -> dict[str, DataFrame]:
    """Return a delivery's valid records by raw table, whether or not they are already loaded."""
    records = materialize(
        parse_records(delivery.where(_is_loadable(feeds)).lines(), feeds)
    )
    return {
        table: records.where(route.where).select(*route.columns)
        for table, route in _build_raw_routes(feeds).items()
    }


def land_documents(delivery: Delivery, feed: DocumentFeed, store: TableStore) -> None:
    """Append the feed's new, readable documents unchanged, and quarantine the unreadable ones."""
    store.commit(append=document_load(delivery, feed, store))


def document_load(
    delivery: Delivery, feed: DocumentFeed, store: TableStore
) -> dict[str, Rows]:
    """Return the rows :func:`land_documents` appends to each table, without committing them."""
    delivery = _filter_unprocessed_files(
        delivery, store, history_table_name(feed), feed.takes_file()
    )
    if delivery is None:
        return {}
    renames = {"text": feed.text_column, "delivered_at": "loaded_at"}
    documents = DocumentReader.of(feed).describe(
        delivery.texts().withColumnsRenamed(renames)
    )
    # Validate the client label only for documents assigned to a client solely by their folder.
    is_label_mismatch = ~is_blank("client_label") & (
        col("client_label") != lit(feed.expected_label)
    )
    misfiled = when(isnotnull("client_id") & is_label_mismatch, "MISFILED")
    classified = documents.withColumn(
        "status", coalesce("set_aside", misfiled, "status")
    )
    raw_columns = ["source_file", *renames.values()]
    is_loaded = col("status") == "LOADED"
    routes = {
        feed.table: Route(is_loaded, raw_columns),
        quarantine_table(feed): Route(isnotnull("reason"), [*raw_columns, "reason"]),
    }
    routed = store.split(
        classified.withColumn("reason", map_values("status", _QUARANTINE_REASONS)),
        routes,
    )
    history = routed.rows.select(
        *DOCUMENT_HISTORY_COLUMNS,
        is_loaded.cast("bigint").alias("rows_loaded"),
        *_TRACKING_COLUMNS,
    )
    return {**routed.parts, history_table_name(feed): history}


def read_landed_records(store: TableStore, feeds: Sequence[CsvFeed]) -> DataFrame:
    """Union all raw CSV tables, renaming their columns by position to ``field_<n>``."""

    def read_positional(feed: CsvFeed) -> DataFrame:
        fields = [
            col(name).alias(f"field_{n}")
            for n, name in enumerate(feed.columns, start=1)
        ]
        target = lit(feed.table).alias("target_table")
        return store.read(feed.table).select(
            target, "source_file", "row_seq", "loaded_at", *fields
        )

    return union_by_name(map(read_positional, feeds), fill_missing=True)


def compute_landing_totals(store: TableStore, feeds: Sequence[CsvFeed]) -> DataFrame:
    """Count the accepted files, loaded rows and quarantined rows for each raw CSV table."""
    accepted = store.read(CSV_HISTORY_TABLE).where(
        ~col("status").isin("SKIPPED", *_QUARANTINE_REASONS)
    )
    metrics = [
        accepted.select("target_table", lit(1).alias("file_count"), "loaded_at"),
        store.read(CSV_QUARANTINE_TABLE).select(
            "target_table", lit(1).alias("rows_rejected")
        ),
    ]
    for feed in feeds:
        target = lit(feed.table).alias("target_table")
        metrics.append(
            store.read(feed.table).select(target, count("*").alias("rows_loaded"))
        )
    count_columns = ("file_count", "rows_loaded", "rows_rejected")
    return (
        union_by_name(metrics, fill_missing=True)
        .groupBy("target_table")
        .agg(
            *(or_zero(F.sum(name)).alias(name) for name in count_columns),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def read_load_history(
    store: TableStore, document_feeds: Sequence[DocumentFeed]
) -> DataFrame:
    """Return every file delivered so far with its folder's client, target table and load result."""
    histories = [store.read(CSV_HISTORY_TABLE)] + [
        store.read(history_table_name(feed)).withColumns(
            {"target_table": lit(feed.table), "rows_rejected": lit(0).cast("bigint")}
        )
        for feed in document_feeds
    ]
    columns = (
        "source_file",
        "client_id",
        "target_table",
        "status",
        "rows_loaded",
        "rows_rejected",
    )
    return union_by_name(history.select(*columns) for history in histories)


def _is_loadable(feeds: Sequence[CsvFeed]) -> Column:
    return is_true(
        col("has_text") & col("target_table").isin([feed.table for feed in feeds])
    )


def _is_accepted() -> Column:
    return col("was_loadable") & isnull("set_aside")


def _filter_unprocessed_files(
    delivery: Delivery, store: TableStore, history_table: str, is_loadable: Column
) -> Delivery | None:
    """Filter a delivery to files not yet in the load history, or return None if none are new.

    A previously skipped file counts as new once it becomes loadable, for example because its
    client has since been added.
    """
    delivery = delivery.narrowed(
        lambda files: files.withColumn("was_loadable", is_loadable)
    )
    if history_table not in store:
        return delivery
    history = store.read(history_table)
    join_keys = ["source_file", "file_version", "was_loadable"]
    loaded = history.where("rows_loaded > 0").select(
        "source_file", lit("CHANGED").alias("_changed")
    )

    def filter_new_files(files: DataFrame) -> DataFrame:
        new_files = lookup(
            files, history.select(join_keys), join_keys, "left_anti", nulls_match=True
        )
        status = coalesce("set_aside", when(col("was_loadable"), col("_changed")))
        flagged = lookup(new_files, loaded, ["source_file"]).withColumn(
            "set_aside", status
        )
        return materialize(flagged.drop("_changed"))

    delivery = delivery.narrowed(filter_new_files)
    return None if delivery.files.isEmpty() else delivery


def _build_raw_routes(feeds: Sequence[CsvFeed]) -> dict[str, Route]:
    target = when(isnull("reason"), col("target_table"))
    lineage_columns = ("source_file", "loaded_at", "row_seq")
    return {
        feed.table: Route(target == feed.table, [*feed.columns, *lineage_columns])
        for feed in feeds
    }


def _build_csv_history(files: DataFrame, records: DataFrame) -> DataFrame:
    file_stats = records.groupBy("source_file").agg(
        count("*").alias("parsed"),
        count("reason").alias("rejected"),
        F.min(when(col("reason").isNotNull(), col("row_seq"))).alias(
            "first_error_line"
        ),
    )
    parsed = or_zero("parsed")
    rejected = or_zero("rejected")
    status = (
        when(~_is_accepted(), coalesce("set_aside", lit("SKIPPED")))
        .when(rejected == 0, "LOADED")
        .when(rejected == parsed, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return lookup(files, file_stats, ["source_file"]).select(
        "source_file",
        "target_table",
        status.alias("status"),
        parsed.alias("rows_parsed"),
        (parsed - rejected).alias("rows_loaded"),
        rejected.alias("rows_rejected"),
        "first_error_line",
        col("delivered_at").alias("loaded_at"),
        *_TRACKING_COLUMNS,
    )
