"""Exact edit-distance join that uses blocking to avoid a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment unchanged and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Only strings that
share a segment therefore need comparing. Common segments, such as a brand in product names, would
still produce quadratically many candidate pairs. Removing the unchanged segment keeps two strings
within ``k`` edits, so oversized blocks are repeatedly split on segments of the remaining text.
Large blocks that are unbalanced, or whose strings are too short to split, use a tiled join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import ROWS_PER_TILE, lookup, tiled_join
from tallyhouse.operators.union import union_by_name
from tallyhouse.runtime import materialize

LARGE_BLOCK_THRESHOLD = 48


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    split_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return ``left_text``/``right_text`` pairs within ``max_edits``, with their ``edit_distance``.

    Each input must have a single string column. ``split_threshold`` affects only performance: a
    block is split further while both sides have more rows than the threshold.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    entries = _entries(left, True, 0).unionByName(_entries(right, False, max_edits))
    final_blocks, needs_tiling = [], False
    while True:
        blocks = _block_by_segment(entries, max_edits)
        large_blocks = materialize(
            _find_large_blocks(blocks, max_edits, split_threshold)
        )
        split_flags = large_blocks.agg(collect_set("is_split")).first()[0]
        needs_tiling |= False in split_flags
        if True not in split_flags:
            return _compare_within_blocks(
                union_by_name([*final_blocks, blocks]), max_edits, needs_tiling
            )
        blocks_to_split = large_blocks.where("is_split").select("block")
        final_blocks.append(lookup(blocks, blocks_to_split, ["block"], "left_anti"))
        entries = materialize(
            lookup(blocks, blocks_to_split, ["block"], "left_semi").distinct()
        )


def _entries(texts: DataFrame, is_left: bool, max_length_diff: int) -> DataFrame:
    """Return one row per distinct string and possible length (``size``) of its left-side match."""
    length = F.length("text")
    sizes = sequence(
        greatest(length - max_length_diff, lit(0)), length + max_length_diff
    )
    return (
        texts.toDF("text")
        .dropna()
        .distinct()
        .select(
            "text",
            lit(is_left).alias("is_left"),
            lit(0).cast("bigint").alias("block"),
            col("text").alias("rest"),
            explode(sizes).alias("size"),
        )
    )


def _block_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-block per segment and remove that segment from ``rest``.

    Some unchanged segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it,
    which bounds its shift in the right-side string.
    """
    num_parts = max_edits + 1
    alignments = [
        struct(lit(part).alias("part"), lit(shift).alias("shift"))
        for part in range(num_parts)
        for shift in range(-part, part + 1)
    ]
    rest, size, part, shift = map(col, ("rest", "size", "part", "shift"))
    start = (size * part / num_parts).cast("int") + shift
    end = (size * (part + 1) / num_parts).cast("int") + shift
    edits_after = F.abs(F.length(rest) - size - shift)
    is_feasible = (
        (edits_after <= max_edits - part) & (start >= 0) & (end <= F.length(rest))
    )
    return (
        entries.select("*", inline(array(*alignments)))
        .where(when(col("is_left"), shift == 0).otherwise(is_feasible))
        .select(
            "text",
            "is_left",
            xxhash64("block", size, part, substr(rest, start + 1, end - start)).alias(
                "block"
            ),
            concat(F.left(rest, start), substr(rest, end + 1)).alias("rest"),
            (size - (end - start)).alias("size"),
        )
    )


def _find_large_blocks(
    blocks: DataFrame, max_edits: int, split_threshold: int
) -> DataFrame:
    """Find blocks too large for a plain join; ``is_split`` is true to split and false to tile."""
    side_counts = count_if("is_left"), count_if(~col("is_left"))
    should_split = (least(*side_counts) > split_threshold) & (F.min("size") > max_edits)
    exceeds_tile = (least(*side_counts) > 0) & (greatest(*side_counts) > ROWS_PER_TILE)
    flagged_df = blocks.groupBy("block").agg(
        should_split.alias("is_split"), exceeds_tile.alias("is_huge")
    )
    return flagged_df.where("is_split OR is_huge").drop("is_huge")


def _compare_within_blocks(
    blocks: DataFrame, max_edits: int, needs_tiling: bool
) -> DataFrame:
    left = blocks.where("is_left").select("block", col("text").alias("left_text"))
    right = blocks.where("NOT is_left").select("block", col("text").alias("right_text"))
    distance = levenshtein("left_text", "right_text", max_edits)
    pairs = (
        tiled_join(left, right, ["block"])
        if needs_tiling
        else left.join(right, "block")
    )
    return (
        pairs.select("left_text", "right_text", distance.alias("edit_distance"))
        .where(col("edit_distance") >= 0)
        .distinct()
    )
