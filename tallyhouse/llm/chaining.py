"""Seed-chain-extend alignment of passages shared by two word sequences."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

# Chaining penalty per skipped word in either sequence. Each matched word scores 1.
GAP_COST = 0.1
# Alignments are split at any gap between anchors whose edit distance exceeds this limit.
MAX_EDITS_IN_GAP = 12
# X-drop threshold: prune diagonals that score more than this many edits below the best extension.
_MAX_STALLED_EDITS = 5


class Anchor(NamedTuple):
    """An exact match of ``length`` words at text offset ``at`` and source offset ``source_at``."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        return self.at + self.length

    @property
    def source_end(self) -> int:
        return self.source_at + self.length


class Passage(NamedTuple):
    """Aligned word ranges in the text and source, with their word-level edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """Fenwick tree with O(log n) updates and prefix-maximum queries."""

    NONE = (float("-inf"), -1)

    def __init__(self, places: int):
        self._tree = [self.NONE] * (places + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the maximum at the 1-based ``index`` with ``entry``."""
        tree = self._tree
        while index < len(tree) and entry > tree[index]:
            tree[index] = entry
            index += index & -index

    def best_up_to(self, index: int) -> tuple[float, int]:
        tree, best = self._tree, self.NONE
        while index:
            if tree[index] > best:
                best = tree[index]
            index &= index - 1
        return best


def chains(anchors: Iterable[tuple[int, int, int]]) -> Iterator[list[Anchor]]:
    """Partition anchors into collinear chains, yielding the highest-scoring first.

    The gap cost separates into one term for each adjacent anchor. Sweeping through the text, the
    best predecessor is therefore a prefix maximum over the source positions of the anchors that
    have already ended.
    """
    anchors = sorted(_merge_anchors(anchors))
    ends = [start + length for start, _, length in anchors]
    source_ends = [source_start + length for _, source_start, length in anchors]
    source_coords = sorted(set(source_ends))
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(source_coords))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                ends[index] + source_ends[index]
            )
            tree.offer(
                bisect_right(source_coords, source_ends[index]), (adjusted_score, index)
            )
        adjusted_score, index = tree.best_up_to(
            bisect_right(source_coords, source_start)
        )
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else -1)

    unused = set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Anchor],
    text: Sequence[int],
    source: Sequence[int],
    min_identity: float,
) -> Iterator[Passage]:
    """Align a chain's gaps and extend its ends, splitting poor alignments at the costliest gap."""
    gap_edits = [
        _edit_distance(
            text[left.end : right.at], source[left.source_end : right.source_at]
        )
        for left, right in pairwise(chain)
    ]
    pending = [(0, len(chain) - 1)]
    while pending:
        first, last = pending.pop()
        inner_edits = gap_edits[first:last]
        head = chain[first]
        tail = chain[last]
        if max(inner_edits, default=0) <= MAX_EDITS_IN_GAP:
            core = Passage(
                head.at, tail.end, head.source_at, tail.source_end, sum(inner_edits)
            )
            passage = extended(core, text, source, min_identity)
            if passage.identity >= min_identity or not inner_edits:
                yield passage
                continue
        split_index = first + inner_edits.index(max(inner_edits))
        pending += [(split_index + 1, last), (first, split_index)]


def extended(
    core: Passage, text: Sequence[int], source: Sequence[int], min_identity: float
) -> Passage:
    """Extend an alignment in both directions, requiring each extension to meet ``min_identity``."""
    left = _extend_alignment(
        text, source, core.start - 1, core.source_start - 1, -1, min_identity
    )
    right = _extend_alignment(text, source, core.end, core.source_end, 1, min_identity)
    return Passage(
        core.start - left[0],
        core.end + right[0],
        core.source_start - left[1],
        core.source_end + right[1],
        left[2] + core.edits + right[2],
    )


def _merge_anchors(anchors: Iterable[tuple[int, int, int]]) -> list[Anchor]:
    """Merge overlapping or adjacent anchors on the same diagonal."""
    runs: list[list[int]] = []
    for diagonal, start, length in sorted(
        [
            (source_start - start, start, length)
            for start, source_start, length in anchors
        ]
    ):
        if runs and runs[-1][0] == diagonal and start <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], start + length)
        else:
            runs.append([diagonal, start, start + length])
    return [
        Anchor(start, start + diagonal, end - start) for diagonal, start, end in runs
    ]


def _iter_wavefronts(
    text: Sequence[int], source: Sequence[int], start: int, source_start: int, step: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest text offset reached on each diagonal after 0, 1, 2, ... edits.

    This is the furthest-reaching form of edit distance (Ukkonen, 1985). On diagonal ``d`` the
    source is ``d`` words ahead. Callers may prune diagonals by deleting them from the yielded dict.
    """
    text_len = len(text) - start if step > 0 else start + 1
    source_len = len(source) - source_start if step > 0 else source_start + 1
    wavefront = {0: 0}
    while wavefront:
        for diagonal, offset in wavefront.items():
            limit = (
                text_len if text_len < source_len - diagonal else source_len - diagonal
            )
            source_base = source_start + step * diagonal
            while (
                offset < limit
                and text[start + step * offset] == source[source_base + step * offset]
            ):
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            has_word = offset < text_len
            has_source_word = offset + diagonal < source_len
            if has_word and next_wavefront.get(diagonal - 1, -1) <= offset:
                next_wavefront[diagonal - 1] = offset + 1
            if (
                has_word
                and has_source_word
                and next_wavefront.get(diagonal, -1) <= offset
            ):
                next_wavefront[diagonal] = offset + 1
            if has_source_word and next_wavefront.get(diagonal + 1, -1) < offset:
                next_wavefront[diagonal + 1] = offset
        wavefront = next_wavefront


def _edit_distance(text: Sequence[int], source: Sequence[int]) -> int:
    """Return the word-level edit distance, capped at :data:`MAX_EDITS_IN_GAP` + 1."""
    if text == source:
        return 0
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(text, source, 0, 0, 1), MAX_EDITS_IN_GAP + 1)
    ):
        if wavefront.get(len(source) - len(text)) == len(text):
            return edits
    return MAX_EDITS_IN_GAP + 1


def _extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    start: int,
    source_start: int,
    step: int,
    min_identity: float,
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) of the best extension meeting ``min_identity``."""
    best_score = 0.0
    best_extension = (0, 0, 0)
    max_error_rate = 1 - min_identity + 1e-9
    for edits, wavefront in enumerate(
        _iter_wavefronts(text, source, start, source_start, step)
    ):
        for diagonal, offset in list(wavefront.items()):
            score = (
                max_error_rate * (offset + diagonal if diagonal < 0 else offset) - edits
            )
            if score > best_score:
                best_score = score
                best_extension = (offset, offset + diagonal, edits)
            elif score < best_score - _MAX_STALLED_EDITS:
                del wavefront[diagonal]
    return best_extension
