"""Enforce database-style constraints at load time, since Parquet does not enforce any."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType

from tallyhouse.functions.columns import all_of, any_of
from tallyhouse.functions.parsing import PRICE_TYPE, parse_as
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.dedup import flag_duplicates
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.store import Route, TableStore


@dataclass(frozen=True)
class Field:
    """A target column read from the source column of the same name; ``default`` replaces nulls."""

    name: str
    data_type: DataType = StringType()
    max_length: int | None = None
    not_null: bool = False
    default: str | None = None

    def text(self, clean_text: bool) -> Column:
        text = col(self.name).cast("string")
        return coalesce(
            empty_to_null(trim(text)) if clean_text else text, lit(self.default)
        )

    def value(self) -> Column:
        return parse_as(self.name, self.data_type)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to the stored parent ``table``. Rows with a null key column are not checked.

    ``references`` lists the parent's column names if they differ from ``columns``.
    """

    columns: Sequence[str]
    table: str
    references: Sequence[str] = ()

    def judge(self, df: DataFrame, parent: DataFrame) -> DataFrame:
        parent_keys = (
            parent.select(*self.references or self.columns)
            .toDF(*self.columns)
            .distinct()
        )
        joined = lookup(
            df, parent_keys.withColumn("_has_parent", lit(True)), self.columns
        )
        is_orphan = all_of(map(isnotnull, self.columns)) & isnull("_has_parent")
        return _add_violation(joined, is_orphan, "foreign_key").drop("_has_parent")


@dataclass(frozen=True)
class TableContract:
    """The schema, unique constraint and foreign keys of a target table."""

    table: str
    fields: Sequence[Field]
    unique: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()

    @property
    def quarantine_table(self) -> str:
        return f"{self.table}_quarantine"

    def judge(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        parents: Mapping[str, DataFrame] | None = None,
        clean_text: bool = True,
    ) -> DataFrame:
        """Cast each record to the target types and add its first ``violation`` (null if valid).

        Rules are checked in this order: ``not_null``, ``too_long``, ``bad_type``,
        ``foreign_key``, ``unique``. Among otherwise valid records with the same key, the first by
        ``order_by`` is accepted. Values are never truncated. ``clean_text`` trims values and
        converts blanks to null before validation.
        """
        normalized = df.withColumns(
            {field.name: field.text(clean_text) for field in self.fields}
        )
        typed_columns = {field.name: field.value() for field in self.fields}
        validated = normalized.withColumns(
            {**typed_columns, "violation": self._value_violation()}
        )
        for key in self.foreign_keys:
            validated = key.judge(validated, parents[key.table])
        if not self.unique:
            return validated
        validated = flag_duplicates(
            validated, [*self.unique, "violation"], order_by, "_is_repeat"
        )
        return _add_violation(validated, col("_is_repeat"), "unique").drop("_is_repeat")

    def load(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        store: TableStore,
        clean_text: bool = True,
    ) -> DataFrame:
        """Overwrite the table with valid records, quarantine the rest, and return all records.

        Quarantined records keep their raw values in ``as_sent``.
        """
        parents = {key.table: store.read(key.table) for key in self.foreign_keys}
        raw_values = struct(*(field.name for field in self.fields))
        validated = self.judge(
            df.withColumn("as_sent", raw_values), order_by, parents, clean_text
        )
        is_valid = col("violation").isNull()
        validated = validated.withColumn("as_sent", when(~is_valid, col("as_sent")))
        routes = {
            self.table: Route(is_valid, df.columns),
            self.quarantine_table: Route(~is_valid, validated.columns),
        }
        written = store.split(validated, routes)
        store.commit(replace=written.parts)
        return written.rows

    def _value_violation(self) -> Column:
        fields = self.fields
        missing = any_of(col(f.name).isNull() for f in fields if f.not_null)
        too_long = any_of(length(f.name) > f.max_length for f in fields if f.max_length)
        bad_type = any_of(col(f.name).isNotNull() & f.value().isNull() for f in fields)
        return (
            when(missing, "not_null")
            .when(too_long, "too_long")
            .when(bad_type, "bad_type")
        )


PRODUCT_CATALOGUE_CONTRACT = TableContract(
    table="product_catalogue",
    fields=(
        Field("sku", max_length=50, not_null=True),
        Field("product_name", max_length=200),
        Field("category", max_length=100),
        Field("unit_price", PRICE_TYPE),
        Field("currency", max_length=10, default="USD"),
        Field("is_active", BooleanType(), default="true"),
    ),
    unique=("client_id", "sku"),
)


def _add_violation(df: DataFrame, is_violated: Column, rule: str) -> DataFrame:
    return df.withColumn("violation", coalesce("violation", when(is_violated, rule)))
