"""Byte-level BPE with a whole-token shortcut, for the batches of a task.

Being in the vocabulary does not make a string one token: the merges may take it apart another
way. :meth:`Encoder.load` therefore runs the tokenizer's own model over every vocabulary string
once, and keeps those that come out as themselves. A pre-token that equals such a string needs no
merging. The others are merged once per batch, however often they occur in it.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from tallyhouse.llm.texts import SPACE, to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The endings that the byte-level split pattern keeps with an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The kinds of character that the pattern tells apart: letters, digits, signs, and else blanks.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)
# Merging side by side costs the square of the length, so longer pre-tokens go one by one.
_MAX_VECTORIZED_BYTES = 32

# Byte-level vocabularies spell these bytes as themselves, and the others from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


@dataclass
class Encoder:
    """The tables of one tokenizer file, which bounds their size."""

    definition: str
    added: list[bytes]
    whole_strings: pa.Array
    whole_ids: np.ndarray
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    _tokenizer: Tokenizer | None = None

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a ``tokenizers`` file and prove which of its strings are whole tokens.

        The default is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
        """
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer.to_str()
        settings = json.loads(definition)
        _validate_tokenizer_config(settings)
        ids = settings["model"]["vocab"]
        merges = settings["model"]["merges"]
        model = tokenizer.model
        to_byte = {letter: byte for byte, letter in _BYTE_TO_UNICODE.items()}
        added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        whole = {
            spelt.translate(to_byte).encode("latin-1"): token_id
            for spelt, token_id in ids.items()
            if [token.id for token in model.tokenize(spelt)] == [token_id]
        } | added
        return cls(
            definition,
            sorted(added, key=len, reverse=True),
            pa.array(whole.keys(), pa.large_binary()),
            np.fromiter(whole.values(), np.uint32),
            np.array(
                [ids[chr(_BYTE_TO_UNICODE[byte])] for byte in range(256)], np.uint32
            ),
            pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
            ),
            np.array([ids[left + right] for left, right in merges], np.uint32),
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its number of tokens and how many of them the shortcut gave."""
        distinct, uses, offsets = self._pre_tokens(texts)
        _, _, lengths, is_whole = self._encode_distinct(distinct)
        return row_sums(lengths[uses], offsets), row_sums(is_whole[uses], offsets)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and the offsets that cut them apart."""
        distinct, uses, offsets = self._pre_tokens(texts)
        ids, starts, lengths, _ = self._encode_distinct(distinct)
        lengths = lengths[uses]
        return (
            ids[concat_ranges(starts[uses], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct pre-tokens, the index of each use of one, and each text's offsets."""
        data, offsets = to_utf8_buffer(texts)
        cuts = _pre_token_boundaries(data, offsets, self._added_spans(data, offsets))
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        uses = coded.indices.to_numpy().astype(np.intp)
        return coded.dictionary, uses, np.searchsorted(cuts, offsets)

    def _added_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present = [token for token in self.added if token in data]
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        return [
            hit.span()
            for text in pairwise(offsets)
            for hit in pattern.finditer(data, *text)
        ]

    def _encode_distinct(self, pre_tokens: pa.Array) -> tuple[np.ndarray, ...]:
        """A pool of ids, and per pre-token its start and length there and whether it is whole."""
        entry = pc.index_in(pre_tokens, self.whole_strings).fill_null(-1).to_numpy()
        is_whole = entry >= 0
        groups = [(np.flatnonzero(is_whole), self.whole_ids[entry[is_whole], None])]
        groups += self._merged(pre_tokens, np.flatnonzero(~is_whole))

        starts, lengths = np.zeros((2, len(pre_tokens)), np.int64)
        filled = 0
        for members, ids in groups:
            lengths[members] = ids.shape[1]
            starts[members] = filled + ids.shape[1] * np.arange(len(members))
            filled += ids.size
        return (
            np.concatenate([ids.ravel() for _, ids in groups]),
            starts,
            lengths,
            is_whole,
        )

    def _merged(
        self, pre_tokens: pa.Array, rest: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Groups of the pre-tokens numbered in ``rest``, each with a matrix of their ids.

        All pre-tokens with equally many symbols form a matrix, in which every row takes its best
        merge. The rows then join those that were one symbol shorter from the start.
        """
        data, offsets = to_utf8_buffer(pre_tokens.view(pa.large_string()))
        byte_ids = self.byte_ids[np.frombuffer(data, np.uint8)]
        sizes = np.diff(offsets)[rest]
        groups = [
            (np.array([index]), self._merged_alone(pre_tokens[index].as_py()))
            for index in rest[sizes > _MAX_VECTORIZED_BYTES]
        ]
        widest = min(sizes.max(initial=0), _MAX_VECTORIZED_BYTES)
        members, (symbols, ranks) = rest[:0], np.zeros((2, 0, widest), np.uint32)
        for width in range(widest, 0, -1):
            joining = rest[sizes == width]
            fresh = byte_ids[offsets[joining, None] + np.arange(width)]
            fresh_ranks = np.full(fresh.shape, len(self.merge_results), np.uint32)
            fresh_ranks[:, :-1] = self._ranks(fresh[:, :-1], fresh[:, 1:])
            members = np.concatenate([members, joining])
            symbols = np.vstack([symbols, fresh])
            ranks = np.vstack([ranks, fresh_ranks])

            best = ranks.argmin(axis=1)
            merges = ranks[np.arange(len(best)), best] < len(self.merge_results)
            groups.append((members[~merges], symbols[~merges]))
            members = members[merges]
            symbols, ranks = self._merge_at(
                symbols[merges], ranks[merges], best[merges]
            )
        return groups

    def _merge_at(
        self, symbols: np.ndarray, ranks: np.ndarray, column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join each row's symbol in ``column`` with the next, and rank the two new pairs."""
        rows, width = symbols.shape
        at = np.arange(rows) * width + column
        results = self.merge_results[ranks.ravel()[at]]
        symbols = np.delete(symbols, at)
        ranks = np.delete(ranks, at)
        at -= np.arange(rows)
        symbols[at] = results
        changed = np.concatenate([at[column > 0] - 1, at[column < width - 2]])
        ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return symbols.reshape(rows, width - 1), ranks.reshape(rows, width - 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; the largest 32-bit value where there is none."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self.merge_pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merged_alone(self, pre_token: bytes) -> np.ndarray:
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self.definition)
        tokens = self._tokenizer.model.tokenize(
            pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return np.array([[token.id for token in tokens]], np.uint32)


def _validate_tokenizer_config(settings: dict) -> None:
    model = settings["model"]
    split = settings["pre_tokenizer"] or {}
    variations = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], split.get("type"), split.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or split["add_prefix_space"]
        or settings["normalizer"]
        or any(model[name] for name in variations)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in settings["added_tokens"]
        )
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves the text as it is."
        )


def _pre_token_boundaries(
    data: bytes, offsets: np.ndarray, added: list[tuple[int, int]]
) -> np.ndarray:
    """Where the byte-level split pattern cuts the texts, with each added token in one piece.

    A pre-token is a run of one kind of character. The last blank before a word stands alone or,
    if it is a space, goes with the word. An apostrophe takes a contraction's ending with it.
    """
    codes = np.frombuffer(data + bytes(3), np.uint8)
    kinds = _classify_characters(codes)
    border = np.zeros(len(codes), bool)
    border[offsets] = True
    border[np.array(added, np.int64).ravel()] = True
    cut = border.copy()
    cut[1:] |= kinds[1:] != kinds[:-1]

    blank = kinds == _WHITESPACE_CLASS
    last_blank = blank[:-1] & ~blank[1:] & ~border[1:]
    cut[1:] &= ~(last_blank & (codes[:-1] == SPACE))
    cut[:-1] |= last_blank & (codes[:-1] < 0x80)
    wide_end = np.flatnonzero(last_blank & (codes[:-1] >= 0x80))
    cut[wide_end - np.where(codes[wide_end - 1] >= 0xC0, 1, 2)] = True

    apostrophes = np.flatnonzero(cut & (codes == ord("'")))
    for ending in _CONTRACTIONS:
        at = apostrophes
        for step, letter in enumerate(ending, start=1):
            at = at[(codes[at + step] == letter) & ~border[at + step]]
        cut[at + 1], cut[at + 1 + len(ending)] = False, True
    for start, end in added:
        cut[start + 1 : end] = False
    return np.flatnonzero(cut[: len(data) + 1])


def _classify_characters(codes: np.ndarray) -> np.ndarray:
    """For each byte, the kind of the character that it belongs to."""
    splitter = ByteLevel(add_prefix_space=False)

    def kind(code_point: int) -> int:
        # Asking the tokenizer's own splitter keeps us on its version of Unicode.
        pieces = (
            splitter.pre_tokenize_str(first + chr(code_point))
            for first in _CHAR_CLASS_EXAMPLES
        )
        return next(
            (index for index, found in enumerate(pieces) if len(found) == 1),
            _WHITESPACE_CLASS,
        )

    ascii_kinds = bytes(map(kind, range(0x80))).ljust(256)
    kinds = np.frombuffer(bytearray(codes).translate(ascii_kinds), np.uint8)
    wide = np.flatnonzero(codes >= 0x80)
    points = np.frombuffer(codes[wide].tobytes().decode().encode("utf-32-le"), "<u4")
    uses, distinct = pd.factorize(points)
    sizes = 2 + (points >= 0x800) + (points >= 0x10000)
    kinds[wide] = np.repeat(
        np.fromiter(map(kind, distinct.tolist()), np.uint8)[uses], sizes
    )
    return kinds
