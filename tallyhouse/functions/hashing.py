"""Deterministic hash keys that any job or system can recompute from a row's values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from tallyhouse.functions.columns import ColumnOrName, as_column

NULL_PLACEHOLDER = "_surrogate_key_null_"


def surrogate_key(
    fields: Sequence[ColumnOrName], null_placeholder: str = NULL_PLACEHOLDER
) -> Column:
    """Return the MD5 hash of the ``-``-delimited field values, using a placeholder for nulls.

    To reproduce another system's keys, pass its placeholder. An empty placeholder makes nulls and
    empty strings hash identically. Avoid floating-point fields, whose formatting varies by system.
    """
    if not fields or isinstance(fields, str):
        raise ValueError("A surrogate key needs a list of at least one field.")
    placeholder = lit(null_placeholder)
    string_values = [
        coalesce(as_column(field).cast("string"), placeholder) for field in fields
    ]
    return md5(concat_ws("-", *string_values))
