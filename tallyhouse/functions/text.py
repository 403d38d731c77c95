"""String cleaning and comparison functions.

Trimming removes only spaces, and case-insensitive matching applies only to ASCII letters, so
results do not depend on the locale or Unicode version.
"""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    create_map,
    lit,
    nullif,
    regexp_replace,
    split,
    translate,
    trim,
    try_element_at,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, is_true

# Local part, a single @, then a domain with an interior dot; no whitespace. Avoids backtracking.
EMAIL_PATTERN = r"^[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\z"

# A free-text note starts at the first run of two or more whitespace characters.
TRAILING_NOTE_PATTERN = r"(?s)\s{2,}.*"

_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or all spaces. Never returns null."""
    return as_column(text).isNull() | (trim(text) == "")


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(string.whitespace))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_email(text: ColumnOrName) -> Column:
    """Check whether a string matches the email address pattern. Returns false for null."""
    return is_true(as_column(text).rlike(EMAIL_PATTERN))


def strip_note(text: ColumnOrName) -> Column:
    """Remove a trailing free-text note: ``'Web   <-- check'`` becomes ``'Web'``."""
    return regexp_replace(text, TRAILING_NOTE_PATTERN, "")


def word(text: ColumnOrName, position: int) -> Column:
    """Split on each space and return the token at ``position`` (1 = first, -1 = last), or null."""
    return try_element_at(split(text, " "), lit(position))


def map_values(
    text: ColumnOrName, mapping: Mapping[str, object], ignore_case: bool = False
) -> Column:
    """Look up values in a small mapping; unmapped values become null."""
    if ignore_case:
        text = ascii_upper(text)
        mapping = {key.translate(_TO_UPPER): value for key, value in mapping.items()}
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), as_column(text))


def matches_glob(path: ColumnOrName, pattern: str) -> Column:
    """Glob-match a full path: ``*`` matches any string (including ``/``), ``?`` one character."""
    return as_column(path).like(pattern.translate(_GLOB_TO_LIKE))


def slug(text: ColumnOrName) -> Column:
    """Lowercase a string, replace spaces and hyphens with ``_`` and remove other punctuation."""
    return regexp_replace(regexp_replace(ascii_lower(text), "[ -]+", "_"), r"\W", "")


def sanitize_column_name(text: str) -> str:
    """Normalize like :func:`slug` and prefix a leading digit with ``_`` so no quoting is needed."""
    name = re.sub(r"\W", "", "_".join(re.split("[ -]+", text)), flags=re.ASCII).lower()
    return f"_{name}" if name[:1].isdigit() else name
