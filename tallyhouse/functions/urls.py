"""Extract components from tracking URLs, which often lack the scheme that ``parse_url`` needs.

Matching is literal and case-sensitive, with no URL decoding.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import empty_to_null

# Scheme prefixes stripped before extracting the host or path.
APP_SCHEMES = ("android-app://",)
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the substring between the scheme and the first ``/`` or ``?``."""
    return regexp_extract(_strip_schemes(url, APP_SCHEMES + WEB_SCHEMES), "^[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between host and query. Input with no ``/`` or ``?`` is treated as a path."""
    stripped = _strip_schemes(url, WEB_SCHEMES)
    return when(
        stripped.rlike("[/?]"), regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first value of a parameter whose name ends in ``name``; null if absent or empty."""
    after_name = split_part(url, lit(f"{name}="), lit(2))
    return empty_to_null(substring_index(after_name, "&", 1))


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    text = as_column(url)
    for scheme in schemes:
        text = replace(text, lit(scheme))
    return text
