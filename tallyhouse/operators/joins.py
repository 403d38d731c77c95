"""Joins that handle skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import all_of, named
from tallyhouse.runtime import materialize, get_shuffle_partitions

ROWS_PER_TILE = 2_000

# Maximum number of 64-bit words in the Bloom filter, which keeps it small enough to broadcast.
_BITMAP_WORDS = 1 << 19

# Key types whose equal values always have equal hashes.
_HASHED_KEY_TYPES = (
    StringType(),
    IntegerType(),
    LongType(),
    DateType(),
    TimestampNTZType(),
)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with at most one row per key, adding its non-key columns.

    No broadcast hint is set: Spark broadcasts ``table`` if it is small enough, and otherwise
    shuffles and splits skewed partitions. Skew join optimization applies only if both sides read
    directly from a shuffle and no downstream step relies on their partitioning, which is not the
    case next to an aggregation or deduplication on the same key. Adding a key hash to the join
    condition forces dedicated shuffles and provides a sort prefix that distinguishes similar IDs.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(on)}
    equals = Column.eqNullSafe if nulls_match else Column.__eq__
    conditions = [equals(named(key), col(alias)) for key, alias in aliases.items()]
    hash_keys = [key for key in on if _is_hash_compatible(rows, table, key)]
    if hash_keys:
        left_keys = map(named, hash_keys)
        right_keys = map(aliases.get, hash_keys)
        conditions.insert(0, xxhash64(*left_keys) == xxhash64(*right_keys))
    joined_df = rows.join(table.withColumnsRenamed(aliases), all_of(conditions), how)
    return joined_df.drop(*aliases.values())


def split_by_bloom_filter(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible key matches and definite non-matches without shuffling it.

    Each key in ``rows`` sets one bit in a size-bounded Bloom filter, so a subsequent exact join
    only shuffles the possible matches. The false positive rate grows with the number of keys,
    reaching about 10% at 3 million.
    """
    key_hash = xxhash64(
        lit(0), *(named(key) for key in keys if _is_hash_compatible(table, rows, key))
    )
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = broadcast(
        rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return table.join(bitmap, is_set, "left_semi"), table.join(
        bitmap, is_set, "left_anti"
    )


def compare_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], count_names: tuple[str, str]
) -> DataFrame:
    """Return each key's row count in both tables, using 0 where the key is absent.

    Equivalent to a null-safe full join of per-key counts, but uses a single partial aggregation.
    """
    key_columns = [named(key) for key in keys]
    is_left = col("_is_left")
    combined_df = left.select(*key_columns, lit(True).alias("_is_left")).union(
        right.select(*key_columns, lit(False))
    )
    return combined_df.groupBy(*key_columns).agg(
        count_if(is_left).alias(count_names[0]),
        count_if(~is_left).alias(count_names[1]),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join two DataFrames, salting keys that may be skewed on both sides.

    A hot key can produce a huge output even when its input is too small to be detected as skewed.
    Its rows are salted into slices of about ``rows_per_tile``, and each pair of left and right
    slices (a tile) gets its own join key. Other keys are not split. Both inputs are read more
    than once.
    """
    counts = compare_key_counts(left, right, on, ("_left_rows", "_right_rows"))
    is_hot_key = greatest("_left_rows", "_right_rows") > rows_per_tile
    pair_count = col("_left_rows").cast("double") * col("_right_rows")
    num_hot_keys, total_pairs = (
        counts.where(pair_count > 0)
        .agg(count_if(is_hot_key), F.sum(pair_count))
        .first()
    )
    # An explicit count stops Spark from coalescing partitions with small input but large output.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    if not num_hot_keys:
        fits_one_tile = (total_pairs or 0) <= rows_per_tile**2
        return (left if fits_one_tile else left.repartition(num_partitions, *on)).join(
            right, list(on)
        )
    hot_keys = materialize(counts.where(is_hot_key & (pair_count > 0)))

    def count_slices(side: str) -> Column:
        return greatest(ceil(col(f"_{side}_rows") / rows_per_tile), lit(1))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash = xxhash64(*map(named, df.columns))
        return (
            lookup(df, hot_keys, on)
            .withColumn(f"_{side}_slice", pmod(row_hash, count_slices(side)))
            .withColumn(
                f"_{other_side}_slice",
                explode(sequence(lit(0), count_slices(other_side) - 1)),
            )
            .drop("_left_rows", "_right_rows")
            .repartition(num_partitions, *on, "_left_slice", "_right_slice")
        )

    salted_keys = [*on, "_left_slice", "_right_slice"]
    joined_df = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return joined_df.drop("_left_slice", "_right_slice")


def _is_hash_compatible(left: DataFrame, right: DataFrame, key: str) -> bool:
    data_type = left.schema[key].dataType
    return data_type in _HASHED_KEY_TYPES and data_type == right.schema[key].dataType
