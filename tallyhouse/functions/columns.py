"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, lit, nullif, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return condition.eqNullSafe(True)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def concat_true_flag_names(flags: Iterable[str]) -> Column:
    """Return the ``|``-delimited names of the true flag columns, or null if there are none."""
    names = concat_ws("|", *(when(col(flag), flag) for flag in flags))
    return nullif(names, lit(""))
