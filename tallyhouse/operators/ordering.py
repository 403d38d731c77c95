"""Distributed row numbering, lag and lead for large tables and skewed groups.

A window over a whole table or a hot key runs in a single task. These operators range-partition
by the sort order instead, which spreads even large groups across tasks.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    from_json,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.runtime import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33
_ROWS_PER_BLOCK = 1_024


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at ``start``.

    Range partitions are sorted and written in parallel. A row's number is its index within its
    partition plus the sizes of all preceding partitions, so only one count per partition is
    collected. Partitions are materialized first because their boundaries are sampled and would
    change on recomputation.
    """
    # Break ties by input partition so that duplicates are also spread across range partitions.
    sort_keys = [*order_by, "_input_partition"]
    sorted_df = materialize(
        df.withColumn("_input_partition", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_row_id", monotonically_increasing_id())
        .drop("_input_partition")
    )
    partition_id = shiftright("_row_id", _INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        name, offset + col("_row_id") % (1 << _INDEX_BITS)
    ).drop("_row_id")


def with_previous(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add ``values`` from the previous row in each group, like ``lag``, for groups of any size."""
    return _with_adjacent_values(df, partition_by, order_by, values, lag, -1)


def with_next(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add ``values`` from the next row in each group, like ``lead``, for groups of any size."""
    return _with_adjacent_values(df, partition_by, order_by, values, lead, 1)


def get_top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], count: int, rank_column: str
) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based ``rank_column`` as the first column."""
    # A sorted limit merges each task's top rows, so the window processes at most `count` rows.
    row_number = F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(row_number.alias(rank_column), "*")


def _with_adjacent_values(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    window_func: Callable[[ColumnOrName], Column],
    offset: int,
) -> DataFrame:
    """Apply ``window_func`` over fixed-size blocks that overlap by one boundary row."""
    numbered_df = with_row_number(df, [*partition_by, *order_by], "_position")
    row_block = floor(col("_position") / _ROWS_PER_BLOCK)
    neighbour_block = floor((col("_position") - offset) / _ROWS_PER_BLOCK)
    window = Window.partitionBy("_block", *partition_by).orderBy("_position")
    return (
        numbered_df.withColumn("_block", explode(sequence(row_block, neighbour_block)))
        .withColumns(
            {name: window_func(value).over(window) for name, value in values.items()}
        )
        .where(col("_block") == row_block)
        .drop("_block", "_position")
    )
