"""Extend shared seeds into passages by aligning the context of each pair of occurrences."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.arrays import mix64, concat_ranges
from tallyhouse.llm.chaining import Passage

# Prevents rounding errors from rejecting a match exactly at the minimum identity.
_TOLERANCE = 1e-9
# Batch sizes for occurrences and pairs, chosen to keep the tables in the CPU cache.
_QUERIES = 64
_SOURCES = 64
_LOOKUPS = 256
_PAIRS = 2048
# Hash width used when counting shared bigrams.
_PAIR_HASH_BITS = 14
# Index a seed's sources once it exceeds this many candidate pairs per occurrence.
_INDEXED_FROM = 256
# Number of probed bigrams guaranteed to be unedited in any of a query's passages.
_MIN_PREFIX_HITS = 3
# The filters sum in single precision, so they accept pairs within this margin of the threshold.
_ROUNDING_MARGIN = 0.1


class MatchBounds(NamedTuple):
    """Bounds derived from a passage's minimum length and maximum edit rate.

    Every passage contains an exact match of ``seed_words`` words and ``word_pairs`` unedited
    bigrams. A minimum-length passage has at most ``edits`` edits.
    """

    min_words: int
    edit_share: float
    seed_words: int
    word_pairs: int
    edits: int

    @classmethod
    def of(cls, min_words: int, min_identity: float) -> Self:
        edit_rate = 1 - min_identity + _TOLERANCE
        edits = int(min_words * edit_rate / min_identity)
        worst_cases = [
            (n, int(n * edit_rate)) for n in range(min_words, 2 * (min_words + edits))
        ]
        seed_words = min(n // (max_edits + 1) for n, max_edits in worst_cases)
        return cls(
            min_words,
            edit_rate,
            seed_words,
            min(n - 2 * max_edits - 1 for n, max_edits in worst_cases),
            edits,
        )

    @property
    def reach(self) -> int:
        """Number of context words on each side of a seed.

        An alignment that extends this far within ``edits`` edits is already a passage.
        """
        return self.min_words + self.edits

    @property
    def width(self) -> int:
        """Context window size in words, including the seed and both flanks."""
        return self.seed_words + 2 * self.reach


class SeedOccurrences(NamedTuple):
    """Occurrences sorted by seed and id, with the seed in the middle of each ``words`` row.

    ``leads`` flags queries whose preceding seed (one word earlier) is not searched for. A seed's
    ``usual`` occurrences share the same preceding word and none is leading, so no exact match can
    start at a pair of them.
    """

    seeds: np.ndarray
    ids: np.ndarray
    leads: np.ndarray
    usual: np.ndarray
    words: np.ndarray


def find_best_sources(
    queries: SeedOccurrences, sources: SeedOccurrences, bounds: MatchBounds
) -> dict[int, tuple[int, int, Passage]]:
    """Map each matched query to its best source, exact match length after the seed, and passage.

    Passage offsets are relative to the seed's start. The source with the longest exact match
    after the seed is chosen, with ties going to the first. Its passage also covers the later seeds
    of an exact match with any other source, so pairs need only be compared where a match starts.
    """
    best_matches = {}
    longest_run = np.full(len(queries.ids), -1)
    before = slice(bounds.reach - 1, None, -1)
    after = slice(-bounds.reach, None)
    for query, source in _rebatch(_filter_by_word_overlap(queries, sources, bounds)):
        is_equal = queries.words[query, after] == sources.words[source, after]
        run_lengths = np.where(
            is_equal.all(axis=1), bounds.reach, is_equal.argmin(axis=1)
        )
        query, source, run_lengths = (
            values[run_lengths > longest_run[query]]
            for values in (query, source, run_lengths)
        )
        query_words, source_words = queries.words[query], sources.words[source]
        left_costs, right_costs = (
            _costs(query_words[:, side], source_words[:, side], bounds.edits)
            for side in (before, after)
        )
        candidates = np.flatnonzero(
            _within_edit_budget(left_costs, right_costs, bounds)
        )
        for pair in candidates[np.argsort(-run_lengths[candidates], kind="stable")]:
            if run_lengths[pair] > longest_run[query[pair]]:
                if passage := _find_best_passage(
                    left_costs[..., pair], right_costs[..., pair], bounds
                ):
                    longest_run[query[pair]] = run_lengths[pair]
                    best_matches[query[pair]] = source[pair], run_lengths[pair], passage
    return best_matches


def _filter_by_word_overlap(
    queries: SeedOccurrences, sources: SeedOccurrences, bounds: MatchBounds
) -> Iterator[np.ndarray]:
    """Filter candidates by counting each query word with no nearby source match as an edit.

    A passage also cannot start or end with such a word. Repetitive texts share many bigrams and
    would all need a full alignment without this filter.
    """
    query_masks = _word_bitmasks(queries.words)
    min_overlap = int(bounds.min_words * (1 - bounds.edit_share))
    source_masks = np.empty_like(sources.words)
    is_cached = np.zeros(len(sources.ids), bool)
    for pairs in _rebatch(_generate_candidates(queries, sources, bounds)):
        if len(uncached := np.unique(pairs[1][~is_cached[pairs[1]]])):
            source_masks[uncached], is_cached[uncached] = (
                _nearby_word_bitmasks(sources.words[uncached], bounds.edits),
                True,
            )
        common_bits = query_masks.take(pairs[0], axis=0)
        common_bits &= source_masks.take(pairs[1], axis=0)
        is_shared = common_bits != 0
        has_min_overlap = (
            np.bitwise_count(np.packbits(is_shared, axis=1)).sum(axis=1) >= min_overlap
        )
        pairs = pairs[:, has_min_overlap]
        is_missing = _seed_flanks(~is_shared[has_min_overlap], bounds)
        excess = _cumulative_excess(is_missing, bounds.edit_share, bounds)
        excess[:, 1:] += is_missing * np.float32(4 * bounds.reach)
        yield pairs[
            :, _min_total_excess(excess, bounds.edit_share, bounds) < _ROUNDING_MARGIN
        ]


def _word_bitmasks(words: np.ndarray) -> np.ndarray:
    """Map each word hash to a 32-bit mask with a single bit set."""
    return np.uint32(1) << (words >> 27)


def _nearby_word_bitmasks(words: np.ndarray, distance: int) -> np.ndarray:
    """Return the bitwise OR of the word masks within ``distance`` of each position."""
    masks = _word_bitmasks(words).T.copy()
    for _ in range(distance):
        masks[1:] = masks[1:] | masks[:-1]
        masks[:-1] = masks[:-1] | masks[1:]
    return masks.T


def _seed_flanks(rows: np.ndarray, bounds: MatchBounds) -> np.ndarray:
    """Return the values flanking each seed, indexed by (side, distance from the seed, row)."""
    return np.array(
        [rows.T[bounds.reach - 1 :: -1], rows.T[-bounds.reach :]], order="C"
    )


def _cumulative_excess(
    flags: np.ndarray, share: float, bounds: MatchBounds
) -> np.ndarray:
    """Compute prefix sums of ``flags - share`` along each flank from :func:`_seed_flanks`."""
    excess = np.zeros((2, bounds.reach + 1, flags.shape[2]), np.float32)
    np.subtract(flags, np.float32(share), out=excess[:, 1:])
    for i in range(bounds.reach):
        excess[:, i + 1] += excess[:, i]
    return excess


def _min_total_excess(
    excess: np.ndarray, share: float, bounds: MatchBounds
) -> np.ndarray:
    """Combine the flanks' cumulative excess into the minimum over spans of ``min_words`` or more."""
    left, right = excess
    for i in reversed(range(bounds.reach)):
        np.minimum(right[i], right[i + 1], out=right[i])
    min_right_words = bounds.min_words - bounds.seed_words - np.arange(len(left))
    return (left + right[min_right_words.clip(0)]).min(
        axis=0
    ) - share * bounds.seed_words


def _generate_candidates(
    queries: SeedOccurrences, sources: SeedOccurrences, bounds: MatchBounds
) -> Iterator[np.ndarray]:
    """Yield (query, earlier source) pairs that start an exact match and may extend to a passage.

    Each query's sources are yielded in order.
    """
    distinct_idx = _deduplicate_sources(sources)
    for query_idx, source_idx in (
        (np.flatnonzero(queries.usual), distinct_idx[~sources.usual[distinct_idx]]),
        (np.flatnonzero(~queries.usual), distinct_idx),
    ):
        query_idx = query_idx[
            np.isin(queries.seeds[query_idx], sources.seeds[source_idx])
        ]
        source_seeds = sources.seeds[source_idx]
        query_idx = query_idx[
            queries.ids[query_idx]
            > sources.ids[
                source_idx[source_seeds.searchsorted(queries.seeds[query_idx])]
            ]
        ]
        seeds, query_starts, query_counts = np.unique(
            queries.seeds[query_idx], return_index=True, return_counts=True
        )
        starts = source_seeds.searchsorted(seeds)
        ends = source_seeds.searchsorted(seeds, side="right")
        needs_scan = np.ones(len(query_idx), bool)
        for i in np.flatnonzero(
            query_counts * (ends - starts)
            > _INDEXED_FROM * (query_counts + ends - starts)
        ):
            indexed_sources = source_idx[starts[i] : ends[i]]
            query_end = query_starts[i] + query_counts[i]
            index = _BigramIndex(sources.words[indexed_sources], bounds)
            for batch_start in range(query_starts[i], query_end, _LOOKUPS):
                batch = slice(batch_start, min(batch_start + _LOOKUPS, query_end))
                query, source, needs_scan[batch] = index.look_up(
                    queries.words[query_idx[batch]]
                )
                query = query_idx[batch][query]
                source = indexed_sources[source]
                yield np.stack([query, source])[
                    :, _is_match_start(queries, query, sources, source, bounds)
                ]
        query_idx = query_idx[needs_scan]
        source_idx = source_idx[np.isin(source_seeds, queries.seeds[query_idx])]
        yield from _filter_by_bigram_count(
            queries, query_idx, sources, source_idx, bounds
        )


def _deduplicate_sources(sources: SeedOccurrences) -> np.ndarray:
    """Return source indices deduplicated by context, as a later duplicate is never the best."""
    weights = mix64(np.arange(sources.words.shape[1], dtype=np.uint64)).astype(
        np.uint32
    )
    keys = sources.seeds + np.einsum("ij,j->i", sources.words, weights)
    order = np.argsort(keys, kind="stable")
    same_key_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    earlier = order[same_key_idx]
    later = order[same_key_idx + 1]
    is_duplicate = (sources.words[earlier] == sources.words[later]).all(axis=1)
    return np.delete(np.arange(len(keys)), later[is_duplicate])


def _is_match_start(
    queries: SeedOccurrences,
    own: np.ndarray,
    sources: SeedOccurrences,
    theirs: np.ndarray,
    bounds: MatchBounds,
) -> np.ndarray:
    """Flag the pairs where a query starts an exact match with an earlier source.

    ``own`` and ``theirs`` are parallel arrays of indices into ``queries`` and ``sources``.
    """
    prev_word_differs = (
        queries.words[own, bounds.reach - 1] != sources.words[theirs, bounds.reach - 1]
    )
    is_earlier = sources.ids[theirs] < queries.ids[own]
    return (
        (sources.seeds[theirs] == queries.seeds[own])
        & is_earlier
        & (prev_word_differs | queries.leads[own])
    )


class _BigramIndex:
    """Inverted index from flanking bigrams to the sources of one seed, for prefix filtering.

    An edit changes at most two bigrams. A query therefore probes only its rarest bigrams, slightly
    more than any passage's edits could change, and skips boilerplate shared by all sources.
    """

    def __init__(self, words: np.ndarray, bounds: MatchBounds):
        self.bounds, self.size = bounds, len(words)
        self.bits = min(max(words.size.bit_length() + 1, 16), 24)
        slots = self._slots(words)
        entries = slots.astype(np.int64) << 32 | np.arange(self.size)
        self.holders = np.sort(entries, axis=None).astype(np.int32)
        self.offsets = np.zeros((1 << self.bits) + 1, np.int32)
        np.add.at(self.offsets[1:], slots.ravel(), np.int32(1))
        np.cumsum(self.offsets, dtype=np.int32, out=self.offsets)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate query and source indices, and flag queries with too few rare bigrams."""
        slots = self._slots(words)
        starts = self.offsets.take(slots)
        counts = self.offsets[1:].take(slots) - starts
        freq_limits = np.zeros(len(words), int)
        pending = np.ones(len(words), bool)
        freq_limit = 1
        while pending.any() and freq_limit < self.size:
            freq_limits[pending] = freq_limit
            pending[pending] = ~self._outlast_edits(
                counts.compress(pending, axis=2) <= freq_limit
            )
            freq_limit *= 3
        counts *= counts <= freq_limits
        pending |= counts.sum(axis=(0, 1)) > self.size + words.shape[1]
        counts *= ~pending
        probes = np.flatnonzero(counts)
        starts = starts.take(probes)
        counts = counts.take(probes)
        hits = np.repeat(probes % len(words) * self.size, counts)
        hits += self.holders[concat_ranges(starts, counts)]
        hits.sort()
        shifted_hits = hits[_MIN_PREFIX_HITS - 1 :]
        return (
            *np.divmod(
                np.unique(shifted_hits[shifted_hits == hits[: len(shifted_hits)]]),
                self.size,
            ),
            pending,
        )

    def _slots(self, words: np.ndarray) -> np.ndarray:
        slots = _seed_flanks(_hash_bigrams(words, self.bits), self.bounds)
        # A bigram before the seed never aligns with one after it.
        slots[1] ^= 1
        return slots

    def _outlast_edits(self, is_selected: np.ndarray) -> np.ndarray:
        """Check that enough selected bigrams remain unedited in every possible passage span."""
        bigram_edit_rate = 2 * self.bounds.edit_share
        min_unedited = _min_total_excess(
            _cumulative_excess(is_selected, bigram_edit_rate, self.bounds),
            bigram_edit_rate,
            self.bounds,
        )
        return min_unedited > _MIN_PREFIX_HITS - 1 + _ROUNDING_MARGIN


def _filter_by_bigram_count(
    queries: SeedOccurrences,
    own: np.ndarray,
    sources: SeedOccurrences,
    theirs: np.ndarray,
    bounds: MatchBounds,
) -> Iterator[np.ndarray]:
    """Scan the given queries and sources and yield the pairs that share enough bigrams.

    ``own`` and ``theirs`` are indices into ``queries`` and ``sources``.
    """
    query_bigrams = _bigram_signatures(queries.words, own, bounds)
    source_bigrams = _bigram_signatures(sources.words, theirs, bounds)
    source_seeds = sources.seeds[theirs]
    source_ids = sources.ids[theirs]
    min_shared = bounds.word_pairs - bounds.seed_words + 1
    lookup_table = np.zeros(
        (1 << _PAIR_HASH_BITS, _QUERIES), np.min_scalar_type(len(query_bigrams))
    )
    for query_start in range(0, len(own), _QUERIES):
        query_batch = own[query_start : query_start + _QUERIES]
        slots = query_bigrams[:, query_start : query_start + _QUERIES] * np.intp(
            _QUERIES
        ) + np.arange(len(query_batch))
        lookup_table.ravel()[slots] = 1
        start = source_seeds.searchsorted(queries.seeds[query_batch[0]])
        end = source_seeds.searchsorted(queries.seeds[query_batch[-1]], side="right")
        rows = start + np.flatnonzero(
            source_ids[start:end] < queries.ids[query_batch].max()
        )
        shared_counts = np.empty((len(rows), _QUERIES), lookup_table.dtype)
        for source_start in range(0, len(rows), _SOURCES):
            source_batch = slice(source_start, source_start + _SOURCES)
            hits = lookup_table.take(
                source_bigrams.take(rows[source_batch], axis=1), axis=0
            )
            hits.sum(axis=0, dtype=lookup_table.dtype, out=shared_counts[source_batch])
        lookup_table.ravel()[slots] = 0
        row, column = np.divmod(
            np.flatnonzero(shared_counts[:, : len(query_batch)] >= min_shared),
            len(query_batch),
        )
        if len(row):
            query = query_batch[column]
            source = theirs[rows[row]]
            yield np.stack([query, source])[
                :, _is_match_start(queries, query, sources, source, bounds)
            ]


def _bigram_signatures(
    words: np.ndarray, rows: np.ndarray, bounds: MatchBounds
) -> np.ndarray:
    """Return one column per row, holding short hashes of (bigram, side, occurrence number).

    Numbering the occurrences means a repeated bigram counts as shared only as often as it appears
    on the same side in the other text.
    """
    signatures = np.empty((bounds.reach, 2, len(rows)), np.uint16)
    for start in range(0, len(rows), _LOOKUPS):
        bigrams = _hash_bigrams(words[rows[start : start + _LOOKUPS]], _PAIR_HASH_BITS)
        flanks = np.stack(
            [bigrams[:, : bounds.reach], bigrams[:, -bounds.reach :] ^ 1], axis=1
        )
        flanks.sort()
        signatures[..., start : start + _LOOKUPS] = flanks.T
    salts = np.zeros_like(signatures[0])
    for hashes, is_repeat in zip(
        signatures[1:], signatures[1:] == signatures[:-1], strict=True
    ):
        salts = (salts + 0x9E37) * is_repeat
        hashes += salts
    signatures &= (1 << _PAIR_HASH_BITS) - 1
    return signatures.reshape(2 * bounds.reach, len(rows))


def _hash_bigrams(words: np.ndarray, bits: int) -> np.ndarray:
    """Hash each bigram to ``bits`` bits. Collisions only cause false positives in the filters."""
    return (words[:, :-1] * np.uint32(0x9E3779B1) + words[:, 1:]) >> (32 - bits)


def _rebatch(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, batch])
        while buffer.shape[1] >= _PAIRS:
            yield buffer[:, :_PAIRS]
            buffer = buffer[:, _PAIRS:]
    yield buffer


def _costs(own: np.ndarray, theirs: np.ndarray, most: int) -> np.ndarray:
    """Compute banded edit distances between query words ``own`` and source words ``theirs``.

    The result is indexed by (query words consumed, diagonal, pair). An entry exceeds the edit limit
    ``most`` if its last words differ. On diagonal ``d`` the source is ``d - most`` words ahead.
    """
    (num_pairs, reach), band_width, over_limit = own.shape, 2 * most + 1, most + 1
    cost_type = np.min_scalar_type(reach + 4 * over_limit).type
    own = own.T.copy()
    padded_source = np.ones((reach + band_width, num_pairs), theirs.dtype)
    padded_source[most : most + reach] = theirs.T
    costs = np.full((reach + 1, band_width, num_pairs), over_limit, cost_type)
    costs[0, most] = 0
    row = costs[0].copy()
    row[most:] = np.arange(over_limit)[:, None]
    for i in range(reach):
        mismatches = (padded_source[i : i + band_width] != own[i]).view(np.uint8)
        deletion_costs = row[1:] + 1
        row = row + mismatches
        np.minimum(row[:-1], deletion_costs, out=row[:-1])
        for step in (1 << power for power in range(most.bit_length())):
            np.minimum(row[step:], row[:-step] + step, out=row[step:])
        if row.min(initial=over_limit) > most:
            return costs[: i + 1]
        np.maximum(row, mismatches * cost_type(over_limit), out=costs[i + 1])
    return costs


def _within_edit_budget(
    back: np.ndarray, on: np.ndarray, bounds: MatchBounds
) -> np.ndarray:
    """Return False for pairs where every long enough span exceeds the edit budget.

    The budget may be based on either text's length. ``back`` and ``on`` are the edit distances
    for the left and right flanks.
    """
    edit_rate = np.float32(bounds.edit_share)
    diagonal_budget = (
        edit_rate
        * np.arange(-bounds.edits, bounds.edits + 1, dtype=np.float32)[:, None]
    )

    def is_within_edit_rate(flank_edits: list[np.ndarray]) -> np.ndarray:
        excess = np.full(
            (2, bounds.reach + 1, flank_edits[0].shape[1]), np.inf, np.float32
        )
        for flank_excess, edits in zip(excess, flank_edits, strict=True):
            flank_excess[: len(edits)] = (
                edits - edit_rate * np.arange(len(edits), dtype=np.float32)[:, None]
            )
        return _min_total_excess(excess, bounds.edit_share, bounds) < _ROUNDING_MARGIN

    def penalize_over_limit(costs: np.ndarray) -> np.ndarray:
        return costs + (costs > bounds.edits) * np.float32(8 * bounds.reach)

    min_edits = [penalize_over_limit(costs.min(axis=1)) for costs in (back, on)]
    within_budget = is_within_edit_rate(min_edits)
    # The source span may be longer than the query span, but by at most one word per edit.
    borderline = np.flatnonzero(
        is_within_edit_rate([edits * (1 - edit_rate) for edits in min_edits])
        & ~within_budget
    )
    within_budget[borderline] = is_within_edit_rate(
        [
            (penalize_over_limit(costs.take(borderline, axis=2)) - diagonal_budget).min(
                axis=1
            )
            for costs in (back, on)
        ]
    )
    return within_budget


def _find_best_passage(
    back: np.ndarray, on: np.ndarray, bounds: MatchBounds
) -> Passage | None:
    """Return the valid passage with the most unused edit budget, or None if there is none.

    ``back`` and ``on`` are one pair's edit distances for the left and right flanks.
    """
    (left, left_diagonal), (right, right_diagonal) = (
        np.nonzero(costs <= bounds.edits) for costs in (back, on)
    )
    edits = back[left, left_diagonal][:, None] + on[right, right_diagonal]
    starts, ends = -left, right + bounds.seed_words
    source_starts = starts - left_diagonal + bounds.edits
    source_ends = ends + right_diagonal - bounds.edits
    lengths = ends - starts[:, None]
    source_lengths = source_ends - source_starts[:, None]
    slack = bounds.edit_share * np.maximum(lengths, source_lengths) - edits
    slack[lengths < bounds.min_words] = -1
    start_idx, end_idx = np.unravel_index(slack.argmax(), slack.shape)
    fields = (
        starts[start_idx],
        ends[end_idx],
        source_starts[start_idx],
        source_ends[end_idx],
        edits[start_idx, end_idx],
    )
    return Passage(*map(int, fields)) if slack[start_idx, end_idx] >= 0 else None
