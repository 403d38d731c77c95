import random
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm import records, seed_extension, seed_search, substring_dedup
from tallyhouse.llm.chaining import GAP_COST, Anchor, Passage, align_chain, chains
from tallyhouse.llm.seed_extension import (
    MatchBounds,
    SeedOccurrences,
    find_best_sources,
)
from tallyhouse.llm.substring_dedup import remove_passages, repeated_passages
from tallyhouse.runtime import materialize
from tests.llm.support import make_documents, replace_words, make_text
from tests.support import rows

PASSAGE, FUZZY, SHORT, WHOLE, LONG = (
    make_text(n, n) for n in (50, 150, 49, 70, 40_000)
)
EDITED_PASSAGE = (
    replace_words(FUZZY, 30, 90).replace("x30 ", "").replace("x90", "two more")
)
TEXTS = [
    (1, f"é {make_text(30, 1)} {PASSAGE} {make_text(9, 2)}"),
    (2, f"{make_text(7, 3)}\n{PASSAGE.replace('a', 'A')}\n{make_text(40, 4)}"),
    (3, f"{FUZZY} {make_text(30, 5)} {SHORT}"),
    (4, f"{SHORT} {make_text(30, 6)} {EDITED_PASSAGE}"),
    # This passage's seeds first occur in fragments that are each too short to match.
    (5, " ".join(WHOLE.split()[:48])),
    (6, " ".join(WHOLE.split()[22:])),
    (7, WHOLE),
    (8, WHOLE),
    (8, WHOLE),
    (9, LONG),
    (10, f"{make_text(20, 7)} {LONG}"),
    (11, f"{make_text(60, 8)} {make_text(60, 8)}"),
    *[(12, None), (13, ""), (14, "short"), (None, PASSAGE)],
]


@pytest.fixture(scope="module")
def passages():
    return materialize(repeated_passages(make_documents(TEXTS)))


def test_locates_exact_and_fuzzy_matches_in_both_documents(passages):
    texts = dict(TEXTS)
    actual = [
        (
            doc_id,
            source_id,
            texts[doc_id][start:end].lower(),
            texts[source_id][source_start:source_end],
            n_edits,
        )
        for doc_id, start, end, source_id, source_start, source_end, _, n_edits in rows(
            passages
        )
    ]
    assert actual == [
        (2, 1, PASSAGE, PASSAGE, 0),
        (4, 3, EDITED_PASSAGE, FUZZY, 3),
        (8, 7, WHOLE, WHOLE, 0),
        (10, 9, LONG, LONG, 0),
    ]


def test_remove_passages_keeps_first_occurrence(passages):
    cleaned = dict(
        rows(remove_passages(make_documents(TEXTS), passages), "doc_id", "text")
    )
    assert (cleaned[2], cleaned[7], cleaned[8]) == (
        f"{make_text(7, 3)}\n\n{make_text(40, 4)}",
        WHOLE,
        "",
    )


def test_covers_all_exact_duplicates_regardless_of_overlap():
    rng = random.Random(1)
    word_pool = [*make_text(300, 1).split(), *["ha"] * 90, *["to", "do"] * 40]
    texts = {}
    for doc_id in range(60):
        starts = rng.sample(range(len(word_pool)), 2)
        excerpts = (
            " ".join(word_pool[start : start + rng.randint(20, 90)]) for start in starts
        )
        texts[doc_id] = f" {make_text(15, 100 + doc_id)} ".join(excerpts)
    covered = {doc_id: set() for doc_id in texts}
    for doc_id, start, end in rows(
        repeated_passages(make_documents(texts)), "doc_id", "start", "end"
    ):
        covered[doc_id].update(
            range(texts[doc_id][:start].count(" "), texts[doc_id][:end].count(" ") + 1)
        )

    first_doc_by_ngram = {}
    for doc_id, text in texts.items():
        words = text.split()
        for pos in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(pos, pos + 50))
        assert all(words[pos] in word_pool for pos in covered[doc_id])


def edit_distance_matrix(text: list[str], source: list[str]) -> np.ndarray:
    """Return the edit distance between every prefix of ``text`` and every prefix of ``source``."""
    offsets = np.arange(len(source) + 1)
    matrix = [offsets]
    for mismatches in np.array(text)[:, None] != np.array(source):
        row = np.r_[
            len(matrix), np.minimum(matrix[-1][1:] + 1, matrix[-1][:-1] + mismatches)
        ]
        matrix.append(np.minimum.accumulate(row - offsets) + offsets)
    return np.array(matrix)


def has_shared_passage(text: list[str], source: list[str]) -> bool:
    """Check for a shared passage by trying every matching word pair as its start and as its end."""
    matches = np.array(text)[:, None] == np.array(source)
    for start, source_start in np.argwhere(matches[:-49]):
        lengths, source_lengths = (np.argwhere(matches[start:, source_start:]) + 1).T
        distances = edit_distance_matrix(text[start:], source[source_start:])[
            lengths, source_lengths
        ]
        if (
            (lengths >= 50) & (5 * distances <= np.maximum(lengths, source_lengths))
        ).any():
            return True
    return False


def test_fuzzy_matches_agree_with_brute_force():
    # The texts and edits are synthetic.
    rng, texts = random.Random(2), {}
    cases = [
        (50, 10),
        (50, 11),
        (60, 3),
        (60, 6),
        (60, 10),
        (60, 12),
        (100, 10),
        (100, 20),
    ]
    for key, (length, edit_count) in enumerate(cases * 20):
        passage = make_text(length, 1000 + key).split()
        texts[2 * key] = " ".join(
            [make_text(9, 2000 + key), *passage, make_text(5, 3000 + key)]
        )
        evenly_spaced = [
            (2 * n + 1) * length // (2 * edit_count) for n in range(edit_count)
        ]
        for pos in evenly_spaced if key < 40 else rng.sample(range(length), edit_count):
            new_word = f"x{key}.{pos}"
            passage[pos] = (
                new_word
                if key < 80
                else rng.choice([new_word, "", f"{passage[pos]} {new_word}"])
            )
        texts[2 * key + 1] = " ".join(
            [make_text(4, 4000 + key), *passage, make_text(8, 5000 + key)]
        )
    edited_ids = range(1, len(texts), 2)
    words = [text.split() for text in texts.values()]
    expected = {
        key for key in edited_ids if has_shared_passage(words[key], words[key - 1])
    }
    assert 100 < len(expected) < len(edited_ids)

    actual = rows(repeated_passages(make_documents(texts)))
    assert len({row[0] for row in actual}) == len(expected)
    for (
        key,
        start,
        end,
        source_id,
        source_start,
        source_end,
        n_words,
        n_edits,
    ) in actual:
        doc_words = texts[key][start:end].split()
        source_words = texts[source_id][source_start:source_end].split()
        assert (
            key in expected and source_id == key - 1 and len(doc_words) == n_words >= 50
        )
        assert (
            edit_distance_matrix(doc_words, source_words)[-1, -1]
            <= n_edits
            <= max(len(doc_words), len(source_words)) / 5
        )


@pytest.mark.parametrize("tile_rows", [2, 4096])
def test_finds_fuzzy_match_when_earlier_documents_contain_fragments(tile_rows):
    # The edit is synthetic.
    texts = {doc_id: dict(TEXTS)[5 + doc_id % 2] for doc_id in range(7)} | {
        7: WHOLE,
        8: replace_words(WHOLE, 35),
    }
    passages_df = repeated_passages(make_documents(texts), tile_rows=tile_rows)
    assert rows(passages_df) == [(8, 0, len(texts[8]), 7, 0, len(WHOLE), 70, 1)]


def test_frequent_line_is_materialized_once_per_occurrence_without_losing_matches(
    monkeypatch,
):
    # The texts and edits are synthetic. Only the shared line's seeds are intact in the edited copy.
    line, row_counts = make_text(14, 1), []
    texts = {
        doc_id: f"{make_text(30, 1000 + doc_id)} {line} {make_text(30, 2000 + doc_id)}"
        for doc_id in range(300)
    }
    texts[300] = replace_words(texts[150], *range(1, 30, 4), *range(44, 74, 4))

    def spy_materialize(df, folder=None):
        materialized_df = materialize(df, folder)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(seed_search, "materialize", spy_materialize)
    monkeypatch.setattr(seed_search, "_PASS_BYTES", 1 << 18)
    passages_df = repeated_passages(make_documents(texts), tile_rows=64)
    assert set(rows(passages_df, "doc_id", "source_doc_id")) == {(300, 150)}
    assert max(row_counts) == len(texts)


def test_seeds_are_batched_and_grouping_does_not_affect_results(monkeypatch, passages):
    row_counts = []

    def spy_materialize(df, folder=None):
        materialized_df = materialize(df, folder)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", spy_materialize)
    monkeypatch.setattr(records, "_GROUP_BYTES", 1 << 17)
    monkeypatch.setattr(seed_search, "_BUCKET_BYTES", 1 << 12)
    assert rows(repeated_passages(make_documents(TEXTS))) == rows(passages)
    assert max(row_counts) < 100


def test_line_context_is_shuffled_once_for_all_its_seeds(monkeypatch):
    # Each synthetic text contains a suffix of the line, starting at one of its 10 seeds.
    line = make_text(13, 1).split()
    batches = []
    with_surroundings = seed_search._with_surroundings
    texts = {
        doc_id: " ".join(
            [
                make_text(64, 1000 + doc_id),
                *line[doc_id % 10 :],
                make_text(64, 2000 + doc_id),
            ]
        )
        for doc_id in range(100)
    }

    def spy_with_surroundings(*args):
        batches.extend(with_surroundings(*args).collect())
        return with_surroundings(*args)

    monkeypatch.setattr(seed_search, "_with_surroundings", spy_with_surroundings)
    assert rows(repeated_passages(make_documents(texts))) == []
    assert (
        sum(len(batch.records) for batch in batches)
        == 550 * seed_search._REPLICA_DTYPE.itemsize
    )
    assert sum(len(batch.words) for batch in batches) <= 4 * (128 + 9) * len(texts)


BOUNDS = MatchBounds.of(50, 0.8)


def make_occurrences(word_ids: np.ndarray, first_id: int) -> SeedOccurrences:
    """Build leading occurrences of a single seed, hashing ``word_ids`` to form their context."""
    ids = first_id + np.arange(len(word_ids))
    hashes = word_ids.astype(np.uint32) * 0x9E3779B1
    return SeedOccurrences(0 * ids, ids, ids >= 0, ids < 0, hashes | 2)


@pytest.mark.parametrize(
    ("length", "is_passage"), [(20, False), (49, False), (50, True)]
)
def test_repeated_word_run_is_aligned_once_and_only_if_long_enough(
    monkeypatch, length, is_passage
):
    word_ids = np.full((1, 128), 1)
    pair_counts = []
    original_costs = seed_extension._costs
    word_ids[0, 62 : 62 + length] = 2

    def spy_costs(query_words, source_words, max_edits):
        pair_counts.append(len(query_words))
        return original_costs(query_words, source_words, max_edits)

    monkeypatch.setattr(seed_extension, "_costs", spy_costs)
    matches = find_best_sources(
        make_occurrences(word_ids, 10),
        make_occurrences(np.full((10, 128), 2), 0),
        BOUNDS,
    )
    assert len(matches) == max(pair_counts) == is_passage


@pytest.mark.parametrize("indexed_from", [1, 1000])
@pytest.mark.parametrize("vocabulary", [10, 5000])
def test_candidate_filters_preserve_best_sources(monkeypatch, vocabulary, indexed_from):
    # The words and edits are synthetic.
    rng = np.random.default_rng(3)
    contexts = rng.integers(2, vocabulary, (2, 100))

    def mutate(words: np.ndarray) -> np.ndarray:
        words = np.where(
            rng.random(100) < 0.12, rng.integers(2, vocabulary, 100), words
        )
        return words.repeat(rng.choice(3, 100, p=[0.04, 0.92, 0.04]))[:62]

    queries, sources = (
        np.array(
            [
                np.r_[mutate(contexts[0])[::-1], 2:6, mutate(contexts[1])]
                for _ in range(count)
            ]
        )
        for count in (40, 20)
    )
    expected = {}
    for query_idx, query in enumerate(queries):
        left_costs, right_costs = (
            seed_extension._costs(
                np.tile(query[side], (20, 1)), sources[:, side], BOUNDS.edits
            )
            for side in (slice(61, None, -1), slice(66, None))
        )
        run_lengths = (query[66:] == sources[:, 66:]).argmin(axis=1)
        for source_idx in np.argsort(-run_lengths, kind="stable"):
            if passage := seed_extension._find_best_passage(
                left_costs[..., source_idx], right_costs[..., source_idx], BOUNDS
            ):
                expected.setdefault(
                    query_idx, (source_idx, run_lengths[source_idx], passage)
                )
    assert 5 < len(expected) < len(queries)

    monkeypatch.setattr(seed_extension, "_INDEXED_FROM", indexed_from)
    assert (
        find_best_sources(
            make_occurrences(queries, 20), make_occurrences(sources, 0), BOUNDS
        )
        == expected
    )


def test_empty_input_has_no_passages():
    assert rows(repeated_passages(make_documents([]))) == []


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_recurrence(seed):
    rng = random.Random(seed)
    starts = sorted(rng.sample(range(150), 40))
    shifts = rng.sample(range(60), 40)
    anchors = [
        Anchor(start, start + shift, rng.randint(1, 9))
        for start, shift in zip(starts, shifts)
    ]

    def gap_cost(prev: Anchor, curr: Anchor) -> float:
        gaps = curr.at - prev.end, curr.source_at - prev.source_end
        return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for anchor in anchors:
        best_scores[anchor] = anchor.length + max(
            [0, *(best_scores[prev] - gap_cost(prev, anchor) for prev in best_scores)]
        )
    first_chain, *other_chains = chains(anchors)
    score = sum(anchor.length for anchor in first_chain) - sum(
        gap_cost(*pair) for pair in pairwise(first_chain)
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(other_chains, first_chain)) == anchors


def test_alignment_splits_at_unrelated_span_and_extends_over_edits():
    source = list(range(200))
    text = [-1 if word in (10, *range(80, 100)) else word for word in source]
    actual = align_chain([Anchor(30, 30, 20), Anchor(120, 120, 20)], text, source, 0.8)
    assert list(actual) == [Passage(0, 80, 0, 80, 1), Passage(100, 200, 100, 200, 0)]
