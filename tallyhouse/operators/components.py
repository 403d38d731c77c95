"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest neighbour, alternating between ordering by value
and by a reseeded hash. Ordering by value contracts a clique, or a star centred on its smallest
node, in one iteration. Ordering by hash shrinks any graph by a constant factor, so even a long
chain needs only O(log n) iterations. The edges of a high-degree node are reduced by partial
aggregation and never collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative ``component`` node."""
    edges = materialize(edges.toDF("one", "other").dropna())
    merge_history = []
    while not merge_history or not edges.isEmpty():
        merge_targets = _choose_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merge_targets)
        edges = materialize(_contract_edges(edges, merge_targets))

    labels = merge_history.pop()
    for merge_targets in reversed(merge_history):
        labels = _relabel(merge_targets, "component", labels)
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
        )

    min_by_value = F.min(least("one", "other"))
    min_by_hash = F.min(least(hash_sort_key("one"), hash_sort_key("other")))["node"]
    endpoints = edges.withColumn("node", explode(array("one", "other")))
    return endpoints.groupBy("node").agg(
        (min_by_hash if seed % 2 else min_by_value).alias("component")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "one", merge_targets), "other", merge_targets)
    return (
        relabelled.where(col("one") != col("other"))
        .select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
