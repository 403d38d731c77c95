"""Suggest a product's category from its name, trained on an already categorised catalogue.

Each word is weighted per category by the share of its products that belong to that category.
The weight grows with the word's frequency and with its concentration in a single category, so
"tent" has a high weight and "large" a low one. Training and scoring use aggregations and joins,
so neither the vocabulary nor the categories have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from tallyhouse.functions.text import ascii_lower, is_blank
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.joins import lookup, tiled_join
from tallyhouse.runtime import materialize

# Additive smoothing: a pseudocount added to each word's product count to down-weight rare words.
SMOOTHING_ALPHA = 1
# Weights are scaled to integers so that their sum does not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000_000


def compute_word_weights(labelled: DataFrame) -> DataFrame:
    """Compute the weight (``vote``) of each ``word`` for every ``category`` it occurs in."""
    tokens = labelled.select(
        "category", explode(_tokenize_product_name()).alias("word")
    )
    counts = tokens.groupBy("word", "category").count()
    totals = counts.groupBy("word").agg(
        F.sum("count").alias("products"), F.max("count").alias("in_top_category")
    )
    share = col("count") / (col("products") + SMOOTHING_ALPHA)
    concentration = col("in_top_category") / col("products")
    weight = (share * concentration * _WEIGHT_SCALE).cast("bigint")
    return lookup(counts, totals, ["word"]).select(
        "word", "category", weight.alias("vote")
    )


def with_suggested_category(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``suggested_category``, predicted from ``product_name`` alone.

    Names with no known words fall back to the catalogue's most common category.
    """
    labelled = catalogue.where(~is_blank("product_name") & ~is_blank("category"))
    names = products.select("product_name").distinct()
    tokens = names.select(
        "product_name", explode(_tokenize_product_name()).alias("word")
    )
    scores = (
        tiled_join(tokens, materialize(compute_word_weights(labelled)), ["word"])
        .groupBy("product_name", "category")
        .agg(F.sum("vote").alias("score"))
    )
    predictions = deduplicate(scores, ["product_name"], [desc("score"), "category"])
    predictions = predictions.select(
        "product_name", col("category").alias("suggested_category")
    )

    category_counts = (
        labelled.groupBy("category").count().orderBy(desc("count"), "category")
    )
    most_common = category_counts.limit(1).select("category").scalar()
    return lookup(products, predictions, ["product_name"]).withColumn(
        "suggested_category", coalesce("suggested_category", most_common)
    )


def _tokenize_product_name() -> Column:
    tokens = regexp_extract_all(ascii_lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(tokens)
