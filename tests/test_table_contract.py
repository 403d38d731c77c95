"""Tests for table contract constraints enforced on load."""

from pyspark.sql.types import IntegerType

from tallyhouse.quality.table_contract import Field, ForeignKey, TableContract
from tests.support import column, rows, table

STOCK_CONTRACT = TableContract(
    table="stock",
    fields=(
        Field("sku", max_length=3, not_null=True),
        Field("units", IntegerType(), default="0"),
        Field("depot"),
    ),
    unique=("sku",),
    foreign_keys=(ForeignKey(["depot"], "depots", ["code"]),),
)


def test_each_record_is_accepted_or_quarantined_with_its_first_violation(store):
    store.overwrite("depots", column("code string", "north", "north"))
    records = table(
        "line int, sku string, units string, depot string",
        (1, "  ", "many", "south"),
        (2, "long", "many", "south"),
        (3, "a", "many", "south"),
        (4, "a", "1", "south"),
        (5, " a ", " ", "north"),
        (6, "a", "2", None),
        (7, "𝒜𝒜𝒜", "2.5", None),
    )
    STOCK_CONTRACT.load(records, ["line"], store)
    assert rows(store.read("stock")) == [(5, "a", 0, "north"), (7, "𝒜𝒜𝒜", 3, None)]
    assert rows(store.read("stock_quarantine"), "line", "violation") == [
        (1, "not_null"),
        (2, "too_long"),
        (3, "bad_type"),
        (4, "foreign_key"),
        (6, "unique"),
    ]


def test_quarantine_preserves_raw_value_when_cast_fails(store):
    store.overwrite("depots", column("code string"))
    records = table(
        "line int, sku string, units string, depot string", (1, "a", "many", None)
    )
    STOCK_CONTRACT.load(records, ["line"], store)
    assert rows(store.read("stock_quarantine"), "units", "as_sent.units") == [
        (None, "many")
    ]
