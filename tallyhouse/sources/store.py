"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place corrupts the table if the job fails, and prevents the job from
reading the table it replaces. Instead, every write goes to a new folder, and a small versioned
manifest lists the folders that make up each table::

    <root>/<table>/write=<id>/<partition>/part-*.parquet
    <root>/_manifests/0000000042.json

A commit is published by creating the next manifest, so it can span several tables. Commits either
append folders or replace whole partitions (copy-on-write), so a read is always a plain scan.
Nothing is deleted, so readers keep the snapshot they opened. Only one application may write at a
time.
"""

import operator
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.files import HadoopPath
from tallyhouse.functions.columns import quoted
from tallyhouse.operators.joins import lookup, split_by_bloom_filter
from tallyhouse.runtime import create_literal_df, run_in_parallel, new_temp_path
from tallyhouse.sources.manifests import ManifestEntry, Manifests

# Maps each partition column of a table to the SQL expression that derives it.
Layout = Mapping[str, str]
# Partition filter: maps partition columns to the values to select (dates or integers).
Partitions = Mapping[str, Collection]

_WRITE_DIR_PATTERN = r"[^/]+/write=[0-9a-f-]{36}"
# Compresses better than Spark's default, which matters because replaced folders stay on disk.
_COMPRESSION_CODEC = "zstd"


class Upsert(NamedTuple):
    """A change that deletes the stored rows matching ``removed`` on ``keys`` and inserts ``rows``.

    ``removed`` defaults to ``rows``. Only partitions that contain a matching key are rewritten,
    and ``within`` limits which partitions are searched.
    """

    rows: DataFrame
    keys: Sequence[str]
    removed: DataFrame | None = None
    within: Partitions | None = None

    @classmethod
    def between(
        cls,
        old_df: DataFrame,
        new_df: DataFrame,
        keys: Sequence[str],
        within: Partitions | None = None,
    ) -> Self:
        """Build the upsert that turns ``old_df`` into ``new_df``, skipping unchanged rows."""
        return cls(new_df.subtract(old_df), keys, old_df.subtract(new_df), within)


class Route(NamedTuple):
    """The row filter and columns that route part of a DataFrame to one table."""

    where: Column
    columns: Sequence[str]


class StagedWrite(NamedTuple):
    """Data that has been written to the store but is not part of a table until committed."""

    folder: str
    schema: StructType


class MultiTableWrite(NamedTuple):
    """The result of a multi-table write: all its ``rows``, and the staged part for each table."""

    rows: DataFrame
    parts: dict[str, StagedWrite]


Rows = DataFrame | StagedWrite


class TableStore:
    """Manages the tables under ``root``, by default a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_temp_path(spark, "tables")
        self._manifests = Manifests(spark, f"{self.root}/_manifests")

    def __contains__(self, name: str) -> bool:
        return name in self._entries()

    def names(self) -> list[str]:
        return sorted(self._entries())

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name).schema)

    def layout(self, name: str) -> Layout:
        return self._entry(name).layout

    def versions(self) -> dict[str, int]:
        """Return the version of the commit that last changed each table."""
        return {name: entry.version for name, entry in self._entries().items()}

    def read(self, name: str, within: Partitions | None = None) -> DataFrame:
        """Read a table, pruning partitions outside ``within`` before any files are listed."""
        entry = self._entry(name)
        return self._scan(_prune_partitions(entry, within), self.schema(name), entry)

    def read_written(self, staged_write: StagedWrite) -> DataFrame:
        """Read a write staged by :meth:`split`, whether or not it has been committed."""
        return self._scan([staged_write.folder], staged_write.schema)

    def folders(self, name: str) -> list[str]:
        """Return the folders in the current version of a table."""
        return self._paths(self._entry(name).folders)

    def unused_folders(self) -> list[str]:
        """List replaced folders and uncommitted writes, safe to delete while no job is running."""
        entries = self._entries().values()
        used_folders = {folder for entry in entries for folder in entry.folders}
        used_write_dirs = {
            re.match(_WRITE_DIR_PATTERN, folder)[0] for folder in used_folders
        }
        unused = set()
        for entry in entries:
            for child in HadoopPath(self.spark, f"{self.root}/{entry.name}").children():
                write_dir = f"{entry.name}/{child}"
                if write_dir not in used_write_dirs:
                    unused.add(write_dir)
                elif entry.layout:
                    unused.update(
                        set(self._partition_folders(write_dir, entry.layout))
                        - used_folders
                    )
        return self._paths(sorted(unused))

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return the stored result."""
        self.commit(replace={name: df})
        return self.read(name)

    def compact(self, name: str) -> None:
        """Compact the small files left by many incremental commits into larger ones."""
        base_version = self._manifests.latest().version
        entry = self._entry(name)
        df = _repartition_by_layout(self.read(name), entry.layout)
        self._manifests.publish(
            [entry._replace(folders=self._write(entry, df))], base_version
        )

    def split(self, df: DataFrame, routes: Mapping[str, Route]) -> MultiTableWrite:
        """Stage data for several tables in a single write, such as a table and its quarantine.

        Each row goes to the first matching route. Nothing is visible until the parts are committed.
        """
        folder = _new_write_path(next(iter(routes)))
        route_index = coalesce(
            *(when(route.where, i) for i, route in enumerate(routes.values()))
        )
        self._save(df.withColumn("_part", route_index), folder, ["_part"])
        parts = {}
        for i, (name, route) in enumerate(routes.items()):
            schema = StructType([df.schema[column] for column in route.columns])
            parts[name] = StagedWrite(f"{folder}/_part={i}", schema)
            HadoopPath(self.spark, f"{self.root}/{parts[name].folder}").make_folder()
        return MultiTableWrite(self._scan([folder], df.schema), parts)

    def commit(
        self,
        replace: Mapping[str, Rows] | None = None,
        append: Mapping[str, Rows] | None = None,
        upsert: Mapping[str, Upsert] | None = None,
        *,
        layouts: Mapping[str, Layout] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Write the tables in parallel, then publish all of them atomically.

        ``layouts`` apply to new and replaced tables; the others keep their existing layout. A table
        whose last change had the same ``batch_id`` is skipped, so micro-batch replays are idempotent.
        """
        base_version, entries = self._manifests.latest()
        write_tasks = []
        for name, change in {
            **(replace or {}),
            **(append or {}),
            **(upsert or {}),
        }.items():
            rows = change.rows if isinstance(change, Upsert) else change
            entry = entries.get(name)
            if entry is None or name in (replace or {}):
                entry = ManifestEntry(
                    name, rows.schema.jsonValue(), (layouts or {}).get(name, {})
                )
            if batch_id is None or batch_id != entry.batch_id:
                write_tasks.append(
                    partial(self._changed, entry._replace(batch_id=batch_id), change)
                )
        if updated_entries := run_in_parallel(operator.call, write_tasks):
            self._manifests.publish(updated_entries, base_version)

    @contextmanager
    def draft(self, run_id: str | None = None) -> Iterator[tuple[Self, set[str]]]:
        """Yield a draft of the store whose commits are published atomically if the block succeeds.

        Also yields the names of the tables already committed to the draft: reusing a ``run_id``
        resumes its draft, unless the store has changed since.
        """
        draft = copy(self)
        draft._manifests = manifests = self._manifests.draft(run_id or uuid.uuid4().hex)
        yield draft, {entry.name for entry in manifests.changes()}
        for entry in manifests.changes():
            for folder in draft.folders(entry.name):
                if not HadoopPath(self.spark, folder).exists():
                    raise FileNotFoundError(
                        f"{folder} is gone; start again with another run id."
                    )
        self._manifests.publish(manifests.changes(), started_at=manifests.base.version)

    def _changed(self, entry: ManifestEntry, change: Rows | Upsert) -> ManifestEntry:
        rows = change.rows if isinstance(change, Upsert) else change
        schema, affected_folders = StructType.fromJson(entry.schema), set()
        if (expected_schema := schema.simpleString()) != (
            actual_schema := rows.schema.simpleString()
        ):
            raise ValueError(
                f"Cannot add {actual_schema} to table {entry.name!r}, which is {expected_schema}."
            )
        if isinstance(change, Upsert) and (
            candidate_folders := _prune_partitions(entry, change.within)
        ):
            delete_keys_df = (
                rows if change.removed is None else change.removed
            ).select(*change.keys)
            join_delete_keys = partial(
                lookup,
                table=delete_keys_df.distinct(),
                on=change.keys,
                nulls_match=True,
            )
            key_locations_df = self._scan(candidate_folders, schema, entry).select(
                *change.keys, _source_folder_column()
            )
            key_locations_df, _ = split_by_bloom_filter(
                key_locations_df, delete_keys_df, change.keys
            )
            matched_folders_df = (
                join_delete_keys(key_locations_df, how="left_semi")
                .select("_folder")
                .distinct()
            )
            if affected_folders := {
                folder for (folder,) in matched_folders_df.collect()
            }:
                candidates_df, unchanged_df = split_by_bloom_filter(
                    self._scan(affected_folders, schema, entry),
                    delete_keys_df,
                    change.keys,
                )
                rows = rows.union(join_delete_keys(candidates_df, how="left_anti"))
        if entry.layout and (isinstance(change, Upsert) or len(entry.layout) > 1):
            rows = _repartition_by_layout(rows, entry.layout)
        if affected_folders:
            # The unchanged rows are already grouped by partition, so copy them without a shuffle.
            rows = _with_partition_columns(rows, entry.layout).union(
                _with_partition_columns(unchanged_df, entry.layout)
            )
        retained_folders = [
            folder for folder in entry.folders if folder not in affected_folders
        ]
        return entry._replace(folders=[*retained_folders, *self._write(entry, rows)])

    def _write(self, entry: ManifestEntry, rows: Rows) -> list[str]:
        if isinstance(rows, StagedWrite):
            return [rows.folder]
        write_dir = _new_write_path(entry.name)
        output_df = _with_partition_columns(rows, entry.layout)
        if entry.layout and "date_key" in rows.columns:
            # A partitioned write sorts anyway; also sorting by date enables data skipping on reads.
            output_df = output_df.sortWithinPartitions(*entry.layout, "date_key")
        self._save(output_df, write_dir, entry.layout)
        return (
            self._partition_folders(write_dir, entry.layout)
            if entry.layout
            else [write_dir]
        )

    def _save(
        self, df: DataFrame, folder: str, partition_columns: Collection[str]
    ) -> None:
        df.write.partitionBy(*partition_columns).parquet(
            f"{self.root}/{folder}", compression=_COMPRESSION_CODEC
        )

    def _partition_folders(self, write_dir: str, layout: Layout) -> list[str]:
        pattern = "/".join([self.root, write_dir, *(f"{name}=*" for name in layout)])
        return [
            path[path.rindex(write_dir) :]
            for path in HadoopPath(self.spark, pattern).matches()
        ]

    def _scan(
        self,
        folders: Collection[str],
        schema: StructType,
        entry: ManifestEntry | None = None,
    ) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if entry and entry.layout:
            reader = reader.option("basePath", f"{self.root}/{entry.name}")
        return reader.parquet(*self._paths(folders)).selectExpr(
            *map(quoted, schema.names)
        )

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _entry(self, name: str) -> ManifestEntry:
        entries = self._entries()
        if name not in entries:
            raise FileNotFoundError(f"No table {name!r} is stored under {self.root}.")
        return entries[name]

    def _entries(self) -> dict[str, ManifestEntry]:
        return self._manifests.latest().entries


def _new_write_path(table: str) -> str:
    return f"{table}/write={uuid.uuid4()}"


def _with_partition_columns(df: DataFrame, layout: Layout) -> DataFrame:
    derived_columns = {
        name: expr(sql) for name, sql in layout.items() if name not in df.columns
    }
    return df.withColumns(derived_columns) if derived_columns else df


def _repartition_by_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance by the partition columns to avoid writing a small file per task and partition."""
    return _with_partition_columns(df, layout).hint("rebalance", *layout)


def _prune_partitions(entry: ManifestEntry, within: Partitions | None) -> list[str]:
    allowed_segments = [
        {f"{name}={value}" for value in values}
        for name, values in (within or {}).items()
    ]
    return [
        folder
        for folder in entry.folders
        if all(s & set(folder.split("/")) for s in allowed_segments)
    ]


def _source_folder_column() -> Column:
    # The path is a URI, so "+" is literal and must not be decoded as a space.
    path = url_decode(F.replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return regexp_extract(path, f".*/({_WRITE_DIR_PATTERN}.*)/", 1).alias("_folder")
