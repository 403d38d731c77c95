"""Parse raw strings into typed values. Malformed input returns null instead of raising.

Spark's casts are too permissive for feed data (``2025-1-5 junk`` casts to a date), so each parser
validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import map_values

PRICE_TYPE = DecimalType(12, 2)
AMOUNT_TYPE = DecimalType(14, 2)
TOTAL_TYPE = DecimalType(38, 2)

# String representations of booleans used in source feeds.
BOOLEAN_STRINGS = {
    "true": True,
    "1": True,
    "yes": True,
    "false": False,
    "0": False,
    "no": False,
}

_MANTISSA_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?\z"
# Zero with any exponent, or an extreme negative exponent: casts reject these or are very slow.
_ZERO_PATTERN = (
    r"^[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++\z|"
    + _MANTISSA_PATTERN
    + r"[eE]-0*+\d{5,}+\z"
)
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def read_decimal(text: ColumnOrName, data_type: DecimalType) -> Column:
    """Parse a decimal with optional sign, point and exponent, rounding half away from zero."""
    trimmed = trim(text)
    return coalesce(
        when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast(data_type)),
        when(trimmed.rlike(_ZERO_PATTERN), lit(0).cast(data_type)),
    )


def read_integer(text: ColumnOrName, data_type: IntegralType = LongType()) -> Column:
    """Parse with :func:`read_decimal` and round to an integer: ``'1.5'`` becomes 2."""
    return read_decimal(text, DecimalType(19, 0)).try_cast(data_type)


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DATE_PATTERN + r"\z"), trimmed.try_cast(DateType()))


def read_utc_time(text: ColumnOrName) -> Column:
    """A real time written like ``2025-12-01T08:30:00Z``, as a reading of the UTC clock."""
    timestamp = substring(text, 1, 19).try_cast(TimestampNTZType())
    return when(as_column(text).rlike(_DATE_PATTERN + r"T\d\d:\d\d:\d\dZ\z"), timestamp)


def read_flag(text: ColumnOrName) -> Column:
    """Parse a boolean using :data:`BOOLEAN_STRINGS`, ignoring case."""
    return map_values(trim(text), BOOLEAN_STRINGS, ignore_case=True)


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string using the appropriate parser for ``data_type``."""
    match data_type:
        case DecimalType():
            return read_decimal(text, data_type)
        case IntegralType():
            return read_integer(text, data_type)
        case DateType():
            return read_date(text)
        case BooleanType():
            return read_flag(text)
        case StringType():
            return as_column(text)
        case _:
            return as_column(text).try_cast(data_type)
