"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm import (
    embedding_dedup,
    exact_dedup,
    html_extraction,
    mixing,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
)
from tallyhouse.llm.byte_bpe import Encoder
from tallyhouse.sources.tables import read_table

TOKEN_LIMIT = 512

# Weight sources equally, and upweight low-resource languages and topics.
MIX_TARGETS = {
    "source": mixing.temperature_shares(0.0),
    "lang": mixing.temperature_shares(0.7),
    "topic": mixing.temperature_shares(0.7),
}

# DuckDB reference queries for two of the jobs. The tests compare the job output against them.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""

DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page with an extractor trained on ``labelled_pages``."""
    extractor = html_extraction.fit_extractor(
        read_table(spark, folder, "labelled_pages")
    )
    return html_extraction.extract_main_text(
        read_table(spark, folder, "pages"), extractor
    )


def secret_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract candidate credentials, so a sample can be manually labelled with ``is_secret``."""
    return secret_scan.extract_candidates(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials in each document with a model trained on ``labelled_findings``."""
    docs, labelled = (
        read_table(spark, folder, t) for t in ("documents", "labelled_findings")
    )
    model = secret_scan.fit_secret_model(labelled, secret_scan.build_dictionary(docs))
    return secret_scan.find_secrets(docs, model)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 512 tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), Encoder.load()
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id as kept."""
    return exact_dedup.build_index(read_table(spark, folder, "documents")).groups()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at weighted Jaccard similarity >= 0.8 and mark the smallest id as kept."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95 and mark the smallest id as kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of at least 50 words repeated from an earlier document, allowing edits."""
    return substring_dedup.repeated_passages(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return one row per piece."""
    return piece_list(read_table(spark, folder, "documents"))


def packed_piece_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layout and checksums from :func:`packed_pieces`, without the token ids."""
    return packed_pieces(spark, folder).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a ranker trained on the labels outside the holdout set."""
    features = quality.build_feature_table(read_table(spark, folder, "documents"))
    scored = quality.classify(features, train_ranker(features, folder))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample about half of the tokens to match the target source, language and topic shares."""
    return mix_decisions(read_table(spark, folder, "documents"))


def piece_list(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece with its token ids and their CRC32 checksum."""
    pieces = packing.pack_documents(docs, Encoder.load()).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_ranker(features: DataFrame, folder: str) -> quality.Ranker:
    """Train a ranker on the ``labels`` table, holding out a third for evaluation."""
    labels = read_table(features.sparkSession, folder, "labels").where(~_is_held_out())
    return quality.fit_ranker(features, quality.sample_preference_pairs(labels))


def mix_decisions(docs: DataFrame) -> DataFrame:
    """Return each document's sampling probability and decision under :data:`MIX_TARGETS`."""
    return mixing.sample_mixture(mixing.with_tokens_and_topic(docs), MIX_TARGETS)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
