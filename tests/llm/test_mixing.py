import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.mixing import (
    fixed_shares,
    sample_mixture,
    temperature_shares,
    with_tokens_and_topic,
)
from tests.llm.support import make_documents, with_clashing_columns
from tests.support import get_final_plan, rows, table


def make_document_metadata(*records: tuple):
    schema = "doc_id long, source string, lang string, topic string, n_tokens long"
    return with_clashing_columns(table(schema, *records))


def test_probabilities_match_reference_raking_and_sample_meets_targets():
    rng = random.Random(0)
    cells = [
        (source := rng.choice([0, 0, 1]), rng.choice([0, 1, source]), doc_id % 2)
        for doc_id in range(6_000)
    ]
    token_counts = [rng.randint(50, 150) for _ in cells]
    target_shares = {"source": [0.5, 0.5], "lang": [0.7, 0.3], "topic": [0.4, 0.6]}

    cell_tokens = np.zeros((2, 2, 2))
    np.add.at(cell_tokens, tuple(np.transpose(cells)), token_counts)
    raked = cell_tokens.copy()
    for axis, shares in [*enumerate(target_shares.values())] * 100:
        view = np.moveaxis(raked, axis, -1)
        view *= 0.2 * cell_tokens.sum() * np.array(shares) / view.sum(axis=(0, 1))

    docs = make_document_metadata(
        *(
            (doc_id, *map(str, cells[doc_id]), token_counts[doc_id])
            for doc_id in range(6_000)
        )
    )
    targets = {
        column: fixed_shares(dict(zip("01", shares)))
        for column, shares in target_shares.items()
    }
    mixture_df = sample_mixture(docs, targets, token_share=0.2, tolerance=1e-6)
    actual = rows(mixture_df)
    assert [row[5] for row in actual] == pytest.approx(
        [(raked / cell_tokens)[cell] for cell in cells], 1e-4
    )
    sampled_tokens = [
        sum(row[4] for row in actual if row[6] and row[2] == lang) for lang in "01"
    ]
    assert sampled_tokens == pytest.approx(
        [0.14 * cell_tokens.sum(), 0.06 * cell_tokens.sum()], rel=0.12
    )
    assert "Python" not in get_final_plan(mixture_df)


def test_distributed_raking_matches_single_task_without_skewed_window(monkeypatch):
    languages = ["en", "en", "de", None]
    docs = make_document_metadata(
        *((n, f"host{n % 51}", languages[n % 4], None, 50 + n) for n in range(300))
    )
    targets = {"source": temperature_shares(0), "lang": temperature_shares(0.5)}
    single_task_result = dict(
        rows(sample_mixture(docs, targets), "doc_id", "probability")
    )
    monkeypatch.delattr("tallyhouse.llm.mixing.Window")
    distributed_df = sample_mixture(docs, targets, cells_per_task=10)
    assert dict(rows(distributed_df, "doc_id", "probability")) == pytest.approx(
        single_task_result
    )


def test_fully_samples_small_source_and_excludes_unlisted_source():
    source_sizes = {"big": 600, "middle": 300, None: 20, "unlisted": 80}
    docs = make_document_metadata(
        *((1, source, "en", None, size) for source, size in source_sizes.items())
    )
    mixture_df = sample_mixture(
        docs, {"source": fixed_shares({"big": 1, "middle": 1, None: 1})}
    )
    expected = {"big": 0.4, "middle": 0.8, None: 1, "unlisted": 0}
    assert dict(rows(mixture_df, "source", "probability")) == pytest.approx(expected)


def test_conflicting_targets_warn_and_first_takes_precedence():
    docs = make_document_metadata((1, "a", "en", None, 100), (2, "b", "de", None, 100))
    targets = {
        "source": temperature_shares(0),
        "lang": fixed_shares({"en": 3, "de": 1}),
    }
    with pytest.warns(UserWarning, match="do not all hold"):
        mixture_df = sample_mixture(docs, targets, max_sweeps=5)
    assert [row.probability for row in mixture_df.collect()] == pytest.approx(
        [0.5, 0.5]
    )


def test_handles_edge_case_rows():
    edge_cases = [(1, None, None, None, 10)] * 2 + [
        (None, "a", None, "t", 20),
        (2, "b", "x", "u", None),
    ]
    targets = {"source": temperature_shares(1), "topic": temperature_shares(0)}
    actual = rows(
        sample_mixture(make_document_metadata(*edge_cases), targets),
        "doc_id",
        "n_tokens",
        "probability",
    )
    assert actual == [(1, 10, 0.5), (1, 10, 0.5), (2, 0, 0.0), (None, 20, 0.5)]
    assert rows(sample_mixture(make_document_metadata(), targets)) == []


def test_texts_with_the_same_keyword_share_a_topic():
    texts = {
        1: "Glaciers, the the the mountains; glaciers.",
        2: "riverbank " * 40_000 + "glaciers " * 40_001,
        3: "only tiny words",
        4: None,
    }
    docs = make_documents(texts).withColumns({"source": lit("web"), "lang": lit("en")})
    actual = rows(
        with_tokens_and_topic(docs, topics=1_000), "doc_id", "n_tokens", "topic"
    )
    topic = actual[0][2]
    assert topic and actual == [
        (1, 6, topic),
        (2, 80_001, topic),
        (3, 3, None),
        (4, 0, None),
    ]
