"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, size

# Matches a split or leaf in the model's toDebugString, which lists each tree's nodes in preorder.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as one ``CASE`` expression over the feature columns per tree."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        trees: int,
        depth: int,
    ) -> Self:
        """Train ``trees`` trees on bootstrap samples of ``train_df``. Labels must be 0 or 1."""
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        classifier = RandomForestClassifier(
            labelCol=label_col, numTrees=trees, maxDepth=depth, seed=0
        )
        nodes = _NODE_PATTERN.finditer(classifier.fit(assembled).toDebugString)
        return cls(tuple(_tree_to_case_expr(nodes, feature_cols) for _ in range(trees)))

    def vote(self) -> Column:
        """Return the fraction of trees that predict 1."""
        # Higher-order functions are interpreted; codegen would exceed the JVM method size limit.
        positive_votes = F.filter(array(*map(expr, self.trees)), lambda vote: vote == 1)
        return size(positive_votes) / len(self.trees)


def _tree_to_case_expr(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return str(int(float(prediction)))
    left = _tree_to_case_expr(nodes, feature_cols)
    right = _tree_to_case_expr(nodes, feature_cols)
    return f"CASE WHEN {feature_cols[int(feature_index)]} <= {threshold}D THEN {left} ELSE {right} END"
