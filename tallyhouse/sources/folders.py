"""List and read delivered files on the executors using Arrow file systems.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and need all
paths collected in one list. Here the paths stay in a DataFrame, so only the listed files are
opened, regardless of their number, and each is parsed in the task that reads it. The readers are
nested functions, so they are pickled by value and run on executors without this package.
"""

from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType, DataType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallyhouse.files import HadoopPath
from tallyhouse.runtime import create_literal_df, get_shuffle_partitions

_BATCH_BYTES = 16 << 20


def resolve_file_system(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder, as the Spark session sees it, to an Arrow file system and path."""
    qualified = HadoopPath(spark, folder).qualified().replace("s3a://", "s3://", 1)
    file_system, path = fs.FileSystem.from_uri(quote(qualified, safe=":/@"))
    return file_system, path.rstrip("/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files with their relative path ``stored_as``, ``size`` and ``modified_ns``.

    The driver expands the tree breadth-first until there is a subdirectory for each core to list.
    """
    file_system, base = resolve_file_system(spark, folder)
    expanded_dirs, subdirs = [], [base]
    while 0 < len(subdirs) <= spark.sparkContext.defaultParallelism:
        listings = (
            file_system.get_file_info(fs.FileSelector(path)) for path in subdirs
        )
        expanded_dirs += subdirs
        subdirs = [
            e.path
            for listing in listings
            for e in listing
            if e.type == fs.FileType.Directory
        ]

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (row for batch in batches for row in batch.to_pylist()):
            selector = fs.FileSelector(
                directory["path"], recursive=directory["is_branch"]
            )
            files = [
                {
                    "stored_as": e.path[len(base) + 1 :],
                    "size": e.size,
                    "modified_ns": e.mtime_ns,
                }
                for e in file_system.get_file_info(selector)
                if e.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    dir_rows = [(path, False) for path in expanded_dirs] + [
        (path, True) for path in subdirs
    ]
    directories = create_literal_df(spark, dir_rows, "path string, is_branch boolean")
    return directories.mapInArrow(
        list_partition, "stored_as string, size long, modified_ns long"
    )


def read_whole_files(files: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's content as ``text``, which is null if ``size`` is null."""
    ranges = files.withColumns({"start": lit(0), "length": col("size")})
    contents = _read_byte_ranges(
        _repartition_for_read(ranges), folder, lambda file, _, length: file.read(length)
    )
    return contents.select(*files.columns, col("read").cast("string").alias("text"))


def read_file_splits(files: DataFrame, folder: str, split_bytes: int) -> DataFrame:
    """Read files as line-aligned splits, each with its ``text`` and ``first_line`` number.

    A line belongs to the split that contains the preceding line feed. A first pass counts the
    line feeds in every split except each file's last, to compute the line numbers.
    """

    def count_line_feeds(file: pa.NativeFile, _start: int, length: int) -> int:
        return file.read(length).count(b"\n")

    def read_lines(file: pa.NativeFile, start: int, length: int) -> bytes | None:
        data = file.read(length)
        if start:
            _, line_feed, data = data.partition(b"\n")
            if not line_feed:
                return None
        while chunk := file.read(1 << 16):
            line_tail, line_feed, _ = chunk.partition(b"\n")
            data += line_tail
            if line_feed:
                return data.removesuffix(b"\r")
        return data

    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(split_bytes))
    remaining = col("size") - col("start")
    splits = files.withColumn("start", explode(offsets))
    ranges_to_count = _repartition_for_read(
        splits.withColumn("length", when(remaining > split_bytes, split_bytes))
    )
    preceding_window = Window.partitionBy("stored_as").orderBy("start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered = _read_byte_ranges(
        ranges_to_count, folder, count_line_feeds, LongType()
    ).select(
        *splits.columns,
        least(remaining, lit(split_bytes)).alias("length"),
        coalesce(F.sum("read").over(preceding_window) + 2, lit(1)).alias("first_line"),
    )
    contents = _read_byte_ranges(_repartition_for_read(numbered), folder, read_lines)
    return contents.select(
        *files.columns, "first_line", col("read").cast("string").alias("text")
    )


def _repartition_for_read(ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges with an explicit count so that AQE does not coalesce them.

    The partitions look small only because the file contents have not been read yet.
    """
    return ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "stored_as", "start"
    )


def _read_byte_ranges(
    ranges: DataFrame,
    folder: str,
    reader: Callable[[pa.NativeFile, int, int], object],
    result_type: DataType = BinaryType(),
) -> DataFrame:
    """Apply ``reader`` to each ``start``/``length`` byte range and add the result as ``read``.

    A null ``length`` yields null without opening the file.
    """
    file_system, base = resolve_file_system(ranges.sparkSession, folder)
    arrow_type = to_arrow_type(result_type)

    def read_range(stored_as: str, start: int, length: int | None) -> object:
        if length is None:
            return None
        with file_system.open_input_file(f"{base}/{stored_as}") as file:
            file.seek(start)
            return reader(file, start, length)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            batch_ranges = batch.select(["stored_as", "start", "length"]).to_pylist()
            for rows_read, byte_range in enumerate(batch_ranges, start=1):
                results.append(read_range(**byte_range))
                buffered_bytes += byte_range["length"] or 0
                if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                    rows = batch.slice(rows_read - len(results), len(results))
                    yield rows.append_column("read", pa.array(results, arrow_type))
                    results, buffered_bytes = [], 0

    schema = StructType([*ranges.schema, StructField("read", result_type)])
    return ranges.mapInArrow(read_partition, schema)
