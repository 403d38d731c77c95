"""Pack small records into binary blobs, which are much cheaper to shuffle than one row each."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import key_offsets, mix64, lengths_to_offsets
from tallyhouse.runtime import get_shuffle_partitions

PACK_SCHEMA = "group long, records binary"
# Input bytes to process per batch when packing records.
PACK_BYTES = 4 << 20
# Target bytes of text per document group.
_GROUP_BYTES = 8 << 20


def estimate_num_groups(text_bytes: int) -> int:
    """Estimate how many groups are needed for each group's records to fit in one task."""
    return 1 + text_bytes // _GROUP_BYTES


def assign_groups(keys: np.ndarray, num_groups: int) -> np.ndarray:
    """Hash-partition 64-bit keys evenly into ``num_groups`` groups."""
    hashes = mix64(keys.view(np.uint64)) >> 32
    return (hashes * np.uint64(num_groups) >> 32).astype(np.min_scalar_type(num_groups))


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``values`` at consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_records(records: np.ndarray, group: np.ndarray) -> pa.Table:
    """Pack records into one :data:`PACK_SCHEMA` row per non-empty group."""
    sizes = np.bincount(group)
    order = np.argsort(group, kind="stable")
    packs = binary(records.take(order), lengths_to_offsets(sizes[sizes > 0]))
    return pa.table({"group": np.flatnonzero(sizes), "records": packs})


def unpack_records(packs: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """Unpack a binary column into a flat array of dtype ``kind``. Nulls are not supported."""
    packs = packs.cast(pa.large_binary())
    if isinstance(packs, pa.ChunkedArray):
        packs = packs.chunk(0) if packs.num_chunks == 1 else packs.combine_chunks()
    _, offsets, data = packs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packs) + 1, 8 * packs.offset)
    return np.frombuffer(data[offsets[0] : offsets[-1]], kind)


def find_duplicates_by_key(
    records: np.ndarray, key: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records with a duplicate ``key``, sorted by key, and each key's offsets."""
    keys = records[key].copy()
    order = np.argsort(keys)
    keys, equals_previous = keys[order], np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    duplicate_idx = np.flatnonzero(equals_previous[1:] | equals_previous[:-1])
    return records.take(order[duplicate_idx]), key_offsets(keys[duplicate_idx])


def apply_by_group(
    packed_df: DataFrame, num_groups: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each group's rows as an Arrow table and combine the results."""
    # An explicit partition count stops Spark from coalescing groups, which are small but CPU-heavy.
    partitioned_df = packed_df.repartition(
        min(num_groups, get_shuffle_partitions(packed_df.sparkSession)), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(func, schema)
