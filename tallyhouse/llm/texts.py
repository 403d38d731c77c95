"""Texts inside a task: slices of bounded size, their bytes, and their words as hashes."""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

SLICE_BYTES = 1 << 18
SPACE = ord(" ")

# What a row counts for besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 64
# A hash and the number of its row share one 64-bit sort key.
_HASH_BITS = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """A byte table that lower-cases A-Z and turns the separators into spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in bytes(range(256)).lower()
    )


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


class TokenizedTexts(NamedTuple):
    """The words of several texts; those of text ``i`` are ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are positions in the bytes that :func:`utf8` gives.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    size: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into parts of at most ``size`` bytes of text plus one row."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        part = lengths_to_offsets(lengths + _ROW_BYTES)[:-1] // size
        firsts = np.flatnonzero(np.diff(part, prepend=-1))
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, and the offsets that cut them apart. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def tokenize_words(
    texts: pa.Array | pa.ChunkedArray, split: bytes = SPLIT_ON_WHITESPACE
) -> TokenizedTexts:
    """Split texts at ASCII separators and hash each word, ignoring the case of A-Z."""
    data, text_offsets = to_utf8_buffer(texts)
    padded = b" " + data.translate(split) + b" " * 8
    in_word = np.frombuffer(padded, np.uint8, len(data) + 2) != SPACE
    before, after = in_word[:-1], in_word[1:]
    edge = before != after
    edge[text_offsets] = True
    starts = np.flatnonzero(edge & after)
    ends = np.flatnonzero(edge & before)

    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, offset=1, strides=(1,))
    lengths = ends - starts
    hashes = mix64(eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * concat_ranges(np.ones_like(further), further)
    rest = eight_bytes_at[starts[word] + skipped]
    rest &= _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    np.add.at(hashes, word, mix64(mix64(rest) + skipped.view(np.uint64)))
    return TokenizedTexts(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, whatever text they belong to."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    runs = hashes.copy()
    for step in range(1, length):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += padded[step : step + len(hashes)]
    return mix64(runs)


def count_distinct_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashes, cut to 48 bits and sorted, with their counts and offsets."""
    if len(offsets) > 1 << (64 - _HASH_BITS):
        raise ValueError("Too many texts at once; cut the batch with slices().")
    rows = offsets_to_row_indices(offsets).view(np.uint64)
    keys, counts = np.unique(
        rows << _HASH_BITS | hashes >> (64 - _HASH_BITS), return_counts=True
    )
    new_offsets = np.searchsorted(
        keys, np.arange(len(offsets), dtype=np.uint64) << _HASH_BITS
    )
    return (keys & np.uint64((1 << _HASH_BITS) - 1)).view(np.int64), counts, new_offsets
