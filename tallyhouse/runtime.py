"""Helpers for running jobs on a cluster: shared scratch space, lineage truncation, concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.files import TempDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(TempDirectory(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory and return its path.

    It is removed when the enclosing :func:`scratch_scope` exits or, outside any scope, when the
    application ends.
    """
    temp_dir = TempDirectory(spark, f"{get_shared_dir(spark)}/tallyhouse")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch directories created in the block, so long-running jobs do not leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a :func:`scratch_folder` and read it back, so it is computed only once.

    The Parquet copy survives executor loss, supports column pruning, and gives Spark an accurate
    size for join planning. Pass an existing empty directory as ``path`` to keep the copy beyond
    the current scope.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so their Spark jobs run concurrently."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(copy_context().run, wrap_target(func), item) for item in items
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work; skip large scans.

    Compressed documents are small on disk but slow to parse. Spark splits a small input into about
    one partition per core, but all its rows can still be in one row group, and so in one task. The
    shuffle is not worthwhile if every partition has less than twice the average rows per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions > 2 * num_cores:
        return df
    if 2 * num_partitions > num_cores:
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        if max(partition_sizes, default=0) * num_cores < 2 * sum(partition_sizes):
            return df
    return df.repartition(num_cores, partition_key)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
