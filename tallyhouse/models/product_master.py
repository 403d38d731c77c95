"""Entity resolution for products that several clients sell under their own SKUs.

Matching runs on distinct names, so its cost does not grow with the number of products that share
a name.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from tallyhouse.functions.text import ascii_lower, is_blank
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.fuzzy import fuzzy_join
from tallyhouse.operators.joins import lookup, tiled_join
from tallyhouse.operators.union import union_by_name
from tallyhouse.runtime import create_literal_df, materialize

MAX_EDIT_DISTANCE = 2
# Shorter names cause false matches, as they are often within two edits of an unrelated name.
MIN_NAME_LENGTH = 8


def match_products_by_name(
    staged_products: DataFrame, left_client: str, right_client: str
) -> DataFrame:
    """Find all product pairs across two clients with an exact or fuzzy name match.

    Returns ``left_sku``, ``right_sku``, ``left_name``, ``right_name`` and ``edit_distance``.
    """
    products = _with_match_names(staged_products)

    def select_candidates(client_id: str, prefix: str) -> DataFrame:
        candidates = _filter_match_candidates(products, client_id).select(
            "match_name", "sku", "product_name"
        )
        return candidates.toDF(f"{prefix}_text", f"{prefix}_sku", f"{prefix}_name")

    name_matches = materialize(_find_similar_names(products, left_client, right_client))
    left_matches = tiled_join(
        select_candidates(left_client, "left"), name_matches, ["left_text"]
    )
    pairs = tiled_join(
        left_matches, select_candidates(right_client, "right"), ["right_text"]
    )
    return pairs.select(
        "left_sku", "right_sku", "left_name", "right_name", "edit_distance"
    )


def build_master_map(staged_products: DataFrame, client_ids: list[str]) -> DataFrame:
    """Map each product to its master: the lowest (client, SKU) in its connected component."""
    products = _with_match_names(staged_products)
    components = connected_components(_build_match_edges(products, client_ids))
    nodes = products.withColumn("node", _node_id(col("client_id"), "match_name"))
    clustered = materialize(lookup(nodes, components, ["node"]))

    product_struct = struct("client_id", "sku", "product_name")
    clusters = (
        clustered.dropna(subset=["component"])
        .groupBy("component")
        .agg(F.min(product_struct).alias("master"), count("*").alias("members"))
    )
    master = coalesce("master", product_struct)
    return lookup(clustered, clusters, ["component"]).select(
        "client_id",
        "sku",
        master["client_id"].alias("master_client_id"),
        master["sku"].alias("master_sku"),
        master["product_name"].alias("master_name"),
        coalesce("members", lit(1)).alias("member_count"),
    )


def build_master_dimension(product_map: DataFrame) -> DataFrame:
    """Build one row per master product from the output of :func:`build_master_map`."""
    masters = product_map.where("client_id = master_client_id AND sku = master_sku")
    return masters.drop("client_id", "sku")


def _with_match_names(staged_products: DataFrame) -> DataFrame:
    """Add ``match_name``: the name as lower-case ASCII letters and digits, or null if too short."""
    name = ascii_lower(regexp_replace("product_name", "[^A-Za-z0-9]", ""))
    match_name = when(length(name) >= MIN_NAME_LENGTH, name).alias("match_name")
    products_with_sku = staged_products.where(~is_blank("sku"))
    return materialize(
        products_with_sku.select("client_id", "sku", "product_name", match_name)
    )


def _filter_match_candidates(products: DataFrame, client_id: str) -> DataFrame:
    return products.where(
        (col("client_id") == client_id) & col("match_name").isNotNull()
    )


def _find_similar_names(
    products: DataFrame, left_client: str, right_client: str
) -> DataFrame:
    left = _filter_match_candidates(products, left_client)
    right = _filter_match_candidates(products, right_client)
    return fuzzy_join(
        left.select("match_name"), right.select("match_name"), MAX_EDIT_DISTANCE
    )


def _build_match_edges(products: DataFrame, client_ids: list[str]) -> DataFrame:
    """Build the edge list of matching names for every client pair; empty for a single client."""
    edge_dfs = [
        _find_similar_names(products, left, right).select(
            _node_id(lit(left), "left_text").alias("one"),
            _node_id(lit(right), "right_text").alias("other"),
        )
        for left, right in combinations(client_ids, 2)
    ]
    return union_by_name(
        edge_dfs
        or [create_literal_df(products.sparkSession, [], "one string, other string")]
    )


def _node_id(client_id: Column, match_name: str) -> Column:
    """Return the graph node id for a client and name.

    A client's products that share a name are linked only if another client matches that name.
    """
    return concat(match_name, lit(":"), client_id)
