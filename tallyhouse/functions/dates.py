"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    make_date,
    minute,
    quarter,
    second,
    timestamp_add,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNITS = (*SECONDS_PER_UNIT, *MONTHS_PER_UNIT)

_EPOCH = date(1970, 1, 1)


def validate_time_unit(unit: str) -> None:
    if unit not in UNITS:
        raise ValueError(f"Unknown time unit {unit!r}; use one of {', '.join(UNITS)}.")


def timestamp_ntz_literal(moment: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def add_units(moment: ColumnOrName, count: Column | int, unit: str) -> Column:
    """Add ``count`` time units and return a ``timestamp_ntz``."""
    validate_time_unit(unit)
    return timestamp_add(unit, lit(count), as_column(moment).cast("timestamp_ntz"))


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, with no time zone adjustment."""
    elapsed = as_column(moment).cast("timestamp_ntz") - timestamp_ntz_literal(_EPOCH)
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def date_of_key(key: ColumnOrName) -> Column:
    """Convert a ``yyyyMMdd`` key to a date, or null for the unknown member's key."""
    key = as_column(key)
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    return when(key > 0, make_date(year, month, day))


def time_key(moment: ColumnOrName) -> Column:
    """Return the time of day as seconds since midnight."""
    return hour(moment) * 3_600 + minute(moment) * 60 + second(moment)


def month_name(day: ColumnOrName) -> Column:
    return date_format(day, "MMMM")


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return date dimension attributes, using ISO weeks and numbering weekdays from Sunday = 0."""
    return {
        "year": F.year(day),
        "quarter": quarter(day),
        "month": F.month(day),
        "month_name": month_name(day),
        "week_of_year": weekofyear(day),
        "day_of_month": dayofmonth(day),
        "day_of_week": dayofweek(day) - 1,
        "day_name": date_format(day, "EEEE"),
        "is_weekend": weekday(day) >= 5,
    }
