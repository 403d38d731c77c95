"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    sort_array,
    when,
    zip_with,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files once its output is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and drop rows with a null id, which can't be referenced."""
    return select_id_and_text(docs).where(col("doc_id").isNotNull())


def only(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``selected_docs`` on ``doc_id``, keeping all ``docs`` columns."""
    ids = selected_docs.select(col("doc_id").alias("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")


def find_connected_components(edges: DataFrame, id_col: str) -> DataFrame:
    """Label each node in the two-column ``edges`` with its connected component.

    Returns the node id as ``id_col``, the component's smallest node id as ``class_id``, and its
    node count as ``class_size``.
    """
    labels = materialize(connected_components(edges))
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("class_id"), count("*").alias("class_size")
    )
    labelled = lookup(labels, component_stats, ["component"], "inner")
    return materialize(
        labelled.select(col("node").alias(id_col), "class_id", "class_size")
    )


def replace_spans(docs: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """Replace the given spans of ``text`` with ``replacement``, leaving other columns unchanged.

    ``spans`` has ``doc_id``, ``start`` and ``end``, as zero-based, end-exclusive character
    offsets. Overlapping or adjacent spans are merged before replacement.
    """
    spans_by_doc = spans.groupBy(col("doc_id").alias("doc_id")).agg(
        sort_array(collect_list(col("start").cast("int"))).alias("starts"),
        sort_array(collect_list(col("end").cast("int"))).alias("ends"),
    )
    text = docs["text"]
    starts = spans_by_doc["starts"]
    ends = spans_by_doc["ends"]

    def extract_gap(start: Column, end: Column) -> Column:
        return when((start < end) | (start == 0), text.substr(start + 1, end - start))

    # With starts and ends sorted independently, each gap runs from the n-th end to the next start.
    gaps = zip_with(
        array_prepend(ends, 0), array_append(starts, length(text) + 1), extract_gap
    )
    cleaned = when(starts.isNull() | text.isNull(), text).otherwise(
        array_join(gaps, replacement)
    )
    return docs.join(
        spans_by_doc, docs["doc_id"] == spans_by_doc["doc_id"], "left"
    ).select(
        *(
            cleaned.alias(name) if name == "text" else docs[quoted(name)]
            for name in docs.columns
        )
    )
