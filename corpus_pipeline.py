"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns
with their values unchanged and drop any others. Null text is treated as empty, a null source or
language is treated as a distinct value, and long texts are not truncated. Exact deduplication
removes duplicate rows and rows with a null id. Empty input produces empty output. See each
operator's docstring for its tie-breaking rules.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, jobs, near_dedup, quality
from tallyhouse.llm.corpus import only
from tallyhouse.runtime import materialize
from tallyhouse.session import build_session
from tallyhouse.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the labels in ``sf_dir``."""
    ranker = jobs.train_ranker(quality.build_feature_table(docs), sf_dir)
    return quality.drop_low_quality(docs.select(DOCUMENT_COLUMNS), ranker)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    representatives = near_dedup.near_duplicate_classes(docs).where("kept")
    return only(docs.select(DOCUMENT_COLUMNS), representatives)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return only(
        docs.select(DOCUMENT_COLUMNS), jobs.mix_decisions(docs).where("sampled")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return their segments."""
    return jobs.piece_list(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
