"""The result of a data test."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame


class Finding(NamedTuple):
    """A check's lazily evaluated rows and the SQL aggregate that computes its failure metric.

    The metric is 0 or null when the check passes. Most checks return only the failing rows and
    count them. As in SQL, a condition that evaluates to null is not a failure. Filter-only checks
    also expose their ``condition`` so that several can be counted in a single scan.
    """

    rows: DataFrame
    fail_calc: str = "count(*)"
    condition: Column | None = None

    @classmethod
    def where(cls, df: DataFrame, condition: Column) -> Self:
        return cls(df.where(condition), condition=condition)
