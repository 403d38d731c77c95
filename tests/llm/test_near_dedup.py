import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.near_dedup import near_duplicate_classes, weighted_minhash
from tallyhouse.llm.shingles import TfIdf, ShingleVectors, fit_tf_idf
from tests.llm.support import (
    make_documents,
    replace_words,
    make_text,
    connected_components,
)
from tests.support import rows


def reference_tfidf_vectors(
    texts: dict[int, str], rare_share: float = 0.01
) -> dict[int, Counter]:
    term_freqs = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        term_freqs[doc_id] = Counter(
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        s: 1 - math.log(max(n / len(texts), rare_share)) for s, n in doc_freqs.items()
    }
    return {
        doc_id: Counter(
            {
                shingle: (1 + math.log(tf)) * idf[shingle]
                for shingle, tf in counts.items()
            }
        )
        for doc_id, counts in term_freqs.items()
    }


def brute_force_dedup(
    texts: dict[int, str], rare_share: float = 0.01
) -> dict[int, int]:
    vectors = reference_tfidf_vectors(texts, rare_share)
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(vectors.items(), 2)
        if (left & right).total() >= 0.8 * (left | right).total()
    ]
    return connected_components(texts, edges)


def test_minhash_collision_rate_matches_weighted_jaccard():
    left_weights, right_weights = np.random.default_rng(1).uniform(0.2, 9, (2, 40))
    vectors = ShingleVectors(
        np.r_[0:40, 10:50], np.r_[left_weights, right_weights], np.array([0, 40, 80])
    )
    intersection = np.minimum(left_weights[10:], right_weights[:30]).sum()
    signatures = weighted_minhash(vectors, 6_000)
    expected = intersection / (left_weights.sum() + right_weights.sum() - intersection)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)


def test_tfidf_weights_use_exact_counts_across_partitions():
    texts = {
        n: f"{make_text(8, 100 + n % 40 // 9)} {make_text(4, n)} a a a a a a"
        for n in range(90)
    }
    vectors = TfIdf.fit(make_documents(texts), rare_share=0.15).vectors(
        pa.array(texts.values())
    )
    expected = [
        vector.total() for vector in reference_tfidf_vectors(texts, 0.15).values()
    ]
    assert vectors.totals() == pytest.approx(expected)


def test_computes_idf_per_shingle_across_blocks(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.shingles._BLOCK_BYTES", 10_000)
    texts = {
        n: f"{make_text(8, 1000 + n // 3)} {make_text(4, n)} a a a a a a"
        for n in range(400)
    }
    docs_with_freqs, tf_idf = fit_tf_idf(
        make_documents(texts).select("doc_id", "text"), 5, 0
    )
    docs_with_freqs = docs_with_freqs.toArrow().sort_by("doc_id")
    expected = [vector.total() for vector in reference_tfidf_vectors(texts, 0).values()]
    assert tf_idf.vectors(
        docs_with_freqs["text"], docs_with_freqs["holders"]
    ).totals() == pytest.approx(expected)


def test_downweights_boilerplate_below_one_percent_document_frequency():
    texts = {n: f"{make_text(94, 5000)} {make_text(10, n)}" for n in range(18)}
    texts |= {n: make_text(6, n) for n in range(18, 2000)} | {2000: texts[0]}
    duplicates_df = near_duplicate_classes(make_documents(texts)).where("not kept")
    assert rows(duplicates_df, "doc_id", "class_id") == [(2000, 0)]


def test_duplicate_classes_match_brute_force():
    rng = random.Random(5)
    texts = {doc_id: make_text(60, 100 + doc_id) for doc_id in range(30)}
    for doc_id in range(30, 90):
        texts[doc_id] = replace_words(
            texts[rng.randrange(doc_id - 8, doc_id)],
            rng.randrange(60),
            mark=str(doc_id),
        )
    expected = brute_force_dedup(texts)
    assert 30 < len(set(expected.values())) < 80
    assert (
        dict(rows(near_duplicate_classes(make_documents(texts)), "doc_id", "class_id"))
        == expected
    )


def test_links_duplicates_in_buckets_with_dissimilar_pivot():
    # Each band has one MinHash sample, and the earlier texts contain all shingles of the later ones.
    passage = make_text(40, 1)
    suffixes = [make_text(40, 10 + n) for n in range(4)]
    texts = {
        n: f"{passage} {suffixes[n % 4]} {make_text(25, 100 + n)}" for n in range(40)
    }
    texts |= {n: f"{passage} {suffixes[n % 4]}" for n in range(40, 52)}
    classes_df = near_duplicate_classes(
        make_documents(texts), bands=3, band_samples=1, rare_share=1, tile_bytes=10_000
    )
    expected = brute_force_dedup(texts, rare_share=1)
    assert len(set(expected.values())) == 44
    assert dict(rows(classes_df, "doc_id", "class_id")) == expected


def test_handles_edge_case_rows():
    long_text = make_text(60_000, 1)
    edge_cases = [
        (1, None),
        (2, " "),
        (3, "Two words"),
        (4, "two\nwords"),
        (5, "two"),
        (5, "two"),
    ]
    edge_cases += [
        (None, "two"),
        (6, long_text),
        (7, replace_words(long_text, 5, 59_000)),
        (8, long_text[: len(long_text) // 2]),
    ]
    assert rows(near_duplicate_classes(make_documents(edge_cases))) == [
        *[
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 5, 1, True),
        ],
        *[(6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True)],
    ]
    assert rows(near_duplicate_classes(make_documents([]))) == []
