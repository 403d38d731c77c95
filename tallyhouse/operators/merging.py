"""Helpers for merging a small batch into a large table, using null-safe key matching.

The large table is only filtered by the batch's keys, so it is not shuffled as long as Spark can
broadcast those keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.joins import lookup, split_by_bloom_filter


def semi_join(table: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch_df``."""
    return lookup(
        table, batch_df.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def prefiltered_semi_join(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter before :func:`semi_join` so that only likely matches are shuffled.

    Reads ``batch_df`` twice.
    """
    return semi_join(split_by_bloom_filter(table, batch_df, keys)[0], batch_df, keys)


def new_firsts(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the earliest batch row per key, unless an existing row precedes or ties with it."""
    existing_keys = existing_df.select(*keys, *order_by, lit(False).alias("_is_new"))
    candidates = batch_df.withColumn("_is_new", lit(True)).unionByName(
        existing_keys, True
    )
    return (
        deduplicate(candidates, keys, [*order_by, "_is_new"])
        .where("_is_new")
        .drop("_is_new")
    )
