"""A quality filter trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a linear function of its text features. The probability that one
document is preferred to another is the sigmoid of their strength difference. Preferences only
determine relative strengths, so the decision threshold is calibrated afterwards, at a quantile
of the strengths across the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    atan,
    explode,
    floor,
    lit,
    tanh,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.arrays import (
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tallyhouse.llm.corpus import select_id_and_text, only
from tallyhouse.llm.texts import (
    count_distinct_hashes,
    ngram_hashes,
    slice_batches,
    to_utf8_buffer,
    tokenize_words,
)
from tallyhouse.runtime import materialize

# Character groups whose frequencies are used as features. All other bytes count as plain letters.
_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "|/\\_<>[]{}",
    "#$%&*+=@^`~",
)
_GROUP_OF_BYTE = bytes(
    next(
        (
            index
            for index, group in enumerate(_CHARACTER_GROUPS, 1)
            if chr(byte) in group
        ),
        0,
    )
    for byte in range(256)
)
# Strength quantiles are estimated from a histogram with at most twice this many bins.
_GRID_STEPS = 1 << 15
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the minimum strength for a document to count as high quality."""

    weights: tuple[float, ...]
    threshold: float

    def margin(self, features: Column) -> Column:
        """Return the document's strength minus the threshold."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(-self.threshold), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a document at the threshold.

        A score of at least 0.5 counts as high quality.
        """
        return (1 + tanh(self.margin(features) / 2)) / 2


def text_features(text: Column) -> Column:
    """Extract language-agnostic character, word length and repetition features of the full text."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return matrix_to_list_array(
            np.vstack([_feature_matrix(batch["text"]) for batch in batches])
        )

    return extract_features(text)


def build_feature_table(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features`` for reuse in fitting and scoring.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with
    a null id are kept. Extra columns are ignored. Empty input returns no rows.
    """
    features = text_features(F.col("text")).alias("features")
    return materialize(select_id_and_text(docs).select("doc_id", features))


def sample_preference_pairs(labels: DataFrame, max_pairs: int = 50_000) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` (quality 1) and a ``loser`` (quality 0).

    At most ``max_pairs`` ids per label are sampled, by hash. Rows with a null id or label are
    ignored. The result is empty unless both labels are present.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.where(F.col("quality") == quality).select(
            F.col("doc_id").cast("long")
        )
        ids = (
            ids.dropna()
            .distinct()
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_pairs)
        )
        return ids.toArrow()["doc_id"].to_numpy()

    winners, losers = sample_ids(1), sample_ids(0)
    n_pairs = len(winners) * len(losers)
    pair_indices = np.random.default_rng(0).choice(
        n_pairs, min(n_pairs, max_pairs), replace=False
    )
    winner_indices, loser_indices = np.divmod(pair_indices, max(len(losers), 1))
    pairs = pa.table(
        {"winner": winners[winner_indices], "loser": losers[loser_indices]}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    features: DataFrame,
    pairs: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = 50_000,
    ridge: float = 1e-4,
) -> Ranker:
    """Fit weights on at most ``max_pairs`` pairs, then calibrate the threshold on all documents.

    The threshold is the ``reject_share`` quantile of the strengths in ``features``. By default,
    that share is estimated as the fraction of the corpus that ranks with the losers rather than
    the winners. Tied documents fall on the same side of the threshold. If no pair has both ids in
    ``features``, there is no training data: every document scores 0.5 and counts as high quality.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1.")
    id_cols = ["winner", "loser"]
    sample = (
        pairs.select(*id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    sampled_ids = sample.select(explode(array(*id_cols)).alias("doc_id")).distinct()
    table = (
        only(features, sampled_ids).groupBy("doc_id").agg(F.min("features")).toArrow()
    )
    ids, feature_vectors = table.columns
    rows = [
        pc.index_in(col, ids).fill_null(-1).to_numpy()
        for col in sample.toArrow().columns
    ]
    winners, losers = np.compress(np.minimum(*rows) >= 0, rows, axis=1)
    if not len(winners):
        return Ranker((0.0,) * _feature_matrix(pa.array([""])).shape[1], 0.0)

    matrix = pc.list_flatten(feature_vectors).to_numpy().reshape(len(table), -1)
    weights = fit_bradley_terry(matrix[winners] - matrix[losers], ridge)
    strengths = matrix @ weights
    ranker = Ranker(
        tuple(weights.tolist()),
        _find_best_threshold(strengths[winners], strengths[losers]),
    )
    shift = _margin_quantile(features, ranker, reject_share)
    return Ranker(ranker.weights, ranker.threshold + shift)


def classify(features: DataFrame, ranker: Ranker) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 for high quality, else 0)."""
    scored = features.select("doc_id", ranker.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Keep rows that score at least 0.5. Preserves all columns and requires no shuffle."""
    return docs.where(ranker.score(text_features(F.col("text"))) >= 0.5)


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the mean logistic loss of winner-minus-loser features using Newton's method."""
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.01)
    scaled = differences / scale
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        misrank_prob = (1 - np.tanh(scaled @ weights / 2)) / 2
        gradient = ridge * weights - misrank_prob @ scaled / len(scaled)
        hessian = (
            (scaled.T * (misrank_prob * (1 - misrank_prob))) @ scaled / len(scaled)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def _find_best_threshold(winners: np.ndarray, losers: np.ndarray) -> float:
    """Return the threshold that misclassifies the fewest distinct winner and loser strengths."""
    winners = np.unique(winners.round(9))
    losers = np.unique(losers.round(9))
    values = np.union1d(winners, losers)
    cutoffs = np.concatenate([[values[0] - 1], (values[:-1] + values[1:]) / 2])
    return float(
        cutoffs[
            np.argmin(
                np.searchsorted(winners, cutoffs) - np.searchsorted(losers, cutoffs)
            )
        ]
    )


def _margin_quantile(
    features: DataFrame, ranker: Ranker, quantile: float | None
) -> float:
    """Approximate the given quantile of the margins of all rows, as closely as ties allow."""
    bin_width = np.pi / 2 / _GRID_STEPS
    bin_index = floor(atan(ranker.margin(F.col("features"))) / bin_width)
    bins, counts = np.array(sorted(features.groupBy(bin_index).count().collect())).T
    target_rank = (
        counts[bins < 0].sum() if quantile is None else quantile * counts.sum()
    )
    edges = np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1])
    return float(
        np.tan(
            edges[np.abs(lengths_to_offsets(counts) - target_rank).argmin()] * bin_width
        )
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    n_groups = len(_CHARACTER_GROUPS) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * n_groups, np.diff(offsets))
    flat_indices += np.frombuffer(data.translate(_GROUP_OF_BYTE), np.uint8)
    char_counts = np.bincount(flat_indices, minlength=len(texts) * n_groups).reshape(
        -1, n_groups
    )

    words = tokenize_words(texts)
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    remaining = words.offsets[1:][offsets_to_row_indices(words.offsets)] - np.arange(
        len(word_lengths)
    )
    equals_next = (words.hashes == np.roll(words.hashes, -1)) & (remaining > 1)
    flags = (
        word_lengths == 1,
        word_lengths <= 3,
        word_lengths >= 8,
        word_lengths >= 20,
        equals_next,
    )
    word_counts = [row_sums(flag, words.offsets) for flag in flags]
    for n in (1, 2, 5):
        is_ngram_start = remaining >= n
        n_ngrams = row_sums(is_ngram_start, words.offsets)
        n_distinct = np.diff(
            count_distinct_hashes(
                ngram_hashes(words.hashes, n)[is_ngram_start],
                lengths_to_offsets(n_ngrams),
            )[2]
        )
        word_counts.append(n_ngrams - n_distinct)

    ratios = np.hstack(
        [
            char_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None],
        ]
    )
    length_features = [np.log1p(n_words), 1 / (1 + n_words)]
    return np.column_stack([ratios, np.sqrt(ratios), *length_features]).astype(
        np.float32
    )
