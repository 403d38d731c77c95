import zlib

import numpy as np
import pytest

from tallyhouse.llm import jobs, quality
from tallyhouse.sources.tables import read_table
from tests.llm.support import make_documents, make_text
from tests.support import rows, table, values

# The low-quality documents are synthetic: ordinary texts in uppercase, with symbols after every word.
TEXTS = {doc_id: make_text(30 + doc_id, doc_id) for doc_id in range(30)}
TEXTS |= {
    doc_id: make_text(doc_id, doc_id).upper().replace(" ", "!! ")
    for doc_id in range(30, 40)
}


def make_labels(*records: tuple):
    return table("doc_id long, quality int", *records)


@pytest.fixture(scope="module")
def features():
    return quality.build_feature_table(make_documents(TEXTS))


@pytest.fixture(scope="module")
def pairs():
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 40, 2)]
    return quality.sample_preference_pairs(
        make_labels(*labels, (None, 1), (1, None), (99, 0))
    )


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    true_labels = dict(rows(read_table(spark, data_dir, "labels"), "doc_id", "quality"))
    scored_rows = rows(jobs.quality_scores(spark, data_dir))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        predictions = [
            row[3] for row in scored_rows if row[1] and true_labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.logistic(size=len(feature_diffs)) < feature_diffs @ true_weights
    fitted_weights = quality.fit_bradley_terry(
        feature_diffs * np.where(first_wins, 1, -1)[:, None], 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


@pytest.mark.parametrize("share, rejected", [(None, 10), (0, 0), (0.5, 20), (1, 40)])
def test_threshold_is_quantile_of_all_document_scores(features, pairs, share, rejected):
    scored_df = quality.classify(features, quality.fit_ranker(features, pairs, share))
    rejected_ids = values(scored_df.where("predicted = 0"), "doc_id")
    assert len(rejected_ids) == rejected and (
        not rejected or rejected_ids[-10:] == list(range(30, 40))
    )


def test_scores_and_filters_edge_case_rows(features, pairs):
    ranker = quality.fit_ranker(features, pairs)
    long_text = make_text(80_000, 1)
    docs = make_documents(
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (3, long_text),
            (None, TEXTS[1]),
            (4, TEXTS[35]),
        ]
    )
    scores = rows(quality.classify(quality.build_feature_table(docs), ranker))
    assert scores[0][1:] == scores[1][1:] and [row[2] for row in scores[2:]] == [
        1,
        1,
        0,
        1,
    ]
    filtered_df = quality.drop_low_quality(docs, ranker)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, _, predicted in scores if predicted
    ]


def test_ranker_trained_on_single_class_rejects_nothing(features):
    ranker = quality.fit_ranker(
        features, quality.sample_preference_pairs(make_labels((1, 1)))
    )
    assert set(rows(quality.classify(features, ranker), "score", "predicted")) == {
        (0.5, 1)
    }
    assert (
        rows(quality.classify(quality.build_feature_table(make_documents([])), ranker))
        == []
    )
