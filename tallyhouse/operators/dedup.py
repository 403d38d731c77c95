"""Deduplication operators: keep one row per key, or flag the duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, max_by, pmod, row_number, struct, when, xxhash64

from tallyhouse.functions.columns import ColumnOrName, named
from tallyhouse.runtime import get_shuffle_partitions

SALTS_PER_PARTITION = 8


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the first row per key, with all its columns. Null is treated as a regular key value.

    Spark plans the rank filter as a group limit before the shuffle, so each task shuffles at most
    one row per key, regardless of skew.
    """
    if not partition_by or not order_by:
        raise ValueError(
            "Deduplication needs at least one key and one ordering column."
        )
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using an aggregation."""
    value_struct = struct(*(named(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(value_struct, struct(*order_by)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*map(named, df.columns))


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[str],
    flag_col: str = "is_duplicate",
) -> DataFrame:
    """Keep every row and add ``flag_col``: false on the first row of each key, true on the rest.

    ``order_by`` must uniquely identify a row within its key. A single window per key would send a
    hot key to one task, so rows are first ranked within salted buckets, and only the first row of
    each bucket is then ranked across the whole key.
    """
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    final_window = Window.partitionBy(*keys, "_lost_in").orderBy(*order_by)
    is_duplicate = col("_lost_in").isNotNull() | (row_number().over(final_window) > 1)
    return (
        df.withColumn("_salt", pmod(xxhash64(*order_by), num_salts))
        .withColumn(
            "_lost_in", when(row_number().over(salted_window) > 1, col("_salt"))
        )
        .withColumn(flag_col, is_duplicate)
        .drop("_salt", "_lost_in")
    )
