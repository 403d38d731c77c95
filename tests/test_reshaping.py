"""Test the projection, pivot, union, discovery and spine operators."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, ilike, lit

from tallyhouse.operators import discovery
from tallyhouse.operators.projection import (
    choose_columns,
    group_by_first,
    nullify_empty,
    star,
)
from tallyhouse.operators.reshape import pivot_columns, dynamic_pivot, unpivot
from tallyhouse.operators.spines import (
    Spine,
    count_active_per_day,
    fill_spine,
    generate_series,
    build_histogram,
)
from tallyhouse.operators.union import union_catalog_relations, union_relations
from tests.support import column, rows, table, values


@pytest.fixture
def shirts():
    return table(
        "size string, color string, price int",
        ("S", "red", 5),
        ("S", "red", 5),
        ("S", "Sea-green's", 7),
        ("M", "red", 9),
        ("L", None, 1),
    )


def test_choose_columns_is_case_insensitive():
    assert choose_columns(["a", "B", "c"], exclude=["b", "absent"]) == ["a", "c"]
    assert choose_columns(["a", "B", "c"], include=["C", "b"]) == ["B", "c"]
    with pytest.raises(ValueError, match="not both"):
        choose_columns(["a"], include=["a"], exclude=["b"])


def test_star_renames_and_qualifies_dotted_column_names():
    df = table("id int, `net.total` int, note string", (1, 2, "x"))
    joined = df.alias("ours").join(df.alias("theirs"), "id")
    selected = joined.select(
        star(df, ["ID", "note"], "our_", "_eur", table_alias="ours")
    )
    assert (selected.columns, rows(selected)) == (["our_net.total_eur"], [(2,)])


def test_nullify_empty_affects_only_string_columns():
    df = table("a string, `b.c` string, n int", ("", "", 0), (" ", "x", 1))
    assert rows(nullify_empty(df)) == [(" ", "x", 1), (None, None, 0)]
    assert rows(nullify_empty(df, ["A", "n"])) == [(" ", "x", 1), (None, "", 0)]


def test_grouping_by_leading_columns(shirts):
    assert rows(group_by_first(shirts, 1).sum("price")) == [
        ("L", 1),
        ("M", 9),
        ("S", 17),
    ]
    with pytest.raises(ValueError):
        group_by_first(shirts, 4)


def test_pivot_fills_missing_values_with_zero(shirts):
    agg_exprs = pivot_columns(
        "color", ["red", "Sea-green's"], prefix="n ", slug_names=True
    )
    pivoted = shirts.groupBy("size").agg(*agg_exprs)
    assert pivoted.columns == ["size", "n_red", "n_sea_greens"]
    assert rows(pivoted) == [("L", 0, 0), ("M", 1, 0), ("S", 2, 1)]


def test_pivot_supports_custom_comparisons_and_aggregates(shirts):
    options = {"then_value": col("price"), "else_value": None}
    pivoted = shirts.agg(
        *pivot_columns("color", {"%RE%": "like_re"}, compare=ilike),
        *pivot_columns(
            "color", ["red"], aggregate=count_distinct, suffix="_prices", **options
        ),
    )
    assert (pivoted.columns, rows(pivoted)) == (["like_re", "red_prices"], [(4, 2)])


def test_dynamic_pivot_keeps_groups_with_null_labels(shirts):
    pivoted = dynamic_pivot(shirts, ["size"], concat("color", lit(".")))
    assert pivoted.columns == ["size", "Sea-green's.", "red."]
    assert rows(pivoted) == [("L", 0, 0), ("M", 0, 1), ("S", 1, 2)]
    assert rows(dynamic_pivot(shirts.where("size = 'L'"), ["size"], col("color"))) == [
        ("L",)
    ]


def test_dynamic_pivot_rejects_labels_differing_only_by_case():
    df = table("day int, label string", (1, "red"), (1, "Red"))
    with pytest.raises(ValueError, match="case"):
        dynamic_pivot(df, ["day"], col("label"))


def test_unpivot_preserves_nulls_and_column_name_case():
    df = table("id int, gone int, `Is New` boolean, `a.b` date", (1, 0, True, None))
    melted = unpivot(df, keep=["ID"], remove=["gone"], field_name="key")
    assert rows(melted, "id", "key", "value") == [
        (1, "Is New", "true"),
        (1, "a.b", None),
    ]
    assert rows(unpivot(df.select("id"), keep=["id"])) == []


def test_union_aligns_by_name_fills_missing_columns_and_widens_types():
    tables = {
        "old": table("id int, name string", (1, "a"), (2, "b")),
        "new": table("Color string, ID bigint", ("red", 2**40)),
    }
    assert rows(union_relations(tables)) == [
        ("new", 2**40, None, "red"),
        ("old", 1, "a", None),
        ("old", 2, "b", None),
    ]
    filtered = union_relations(
        tables,
        include=["id"],
        column_types={"Id": "string"},
        source_column=None,
        where="id < 2",
    )
    assert rows(filtered) == [("1",)]
    with pytest.raises(ValueError, match="not both"):
        union_relations(tables, include=["id"], exclude=["name"])
    with pytest.raises(ValueError, match="No columns"):
        union_relations(tables, include=["absent"])


def test_shards_are_discovered_by_pattern_or_prefix_and_unioned(spark):
    for database in ("shop_eu", "shop_us"):
        spark.sql(f"CREATE DATABASE {database}")
    column("id int", 1).write.saveAsTable("shop_eu.events_01")
    views = {
        "shop_us.events_02": "2 AS id, 'x' AS note",
        "shop_eu.events_old": "3 AS id",
    }
    for name, columns in (views | {"shop_eu.eventsx": "4 AS id"}).items():
        spark.sql(f"CREATE VIEW {name} AS SELECT {columns}")

    by_prefix = discovery.find_relations_by_prefix(spark, "SHOP_EU", "Events_")
    assert by_prefix == [
        ("shop_eu", "events_01", False),
        ("shop_eu", "events_old", True),
    ]
    by_pattern = discovery.find_relations(spark, "shop%", r"events\_%", exclude="%OLD")
    assert rows(union_catalog_relations(spark, by_pattern)) == [
        ("shop_eu.events_01", 1, None),
        ("shop_us.events_02", 2, "x"),
    ]


def test_get_column_values_sorts_by_frequency_or_custom_order(shirts):
    assert discovery.get_column_values(shirts, "color") == ["red", "Sea-green's", None]
    assert discovery.get_column_values(shirts, "size", where="price > 5") == ["M", "S"]
    cheapest = discovery.get_column_values(
        shirts, "size", order_by=[F.max("price")], max_records=2
    )
    assert cheapest == ["L", "S"]


def test_get_column_values_does_not_truncate_large_results(spark):
    assert discovery.get_column_values(spark.range(20_000), "id") == list(range(20_000))


def test_get_top_values_returns_default_or_raises_for_missing_table(spark, shirts):
    def load_missing_table():
        return spark.table("not_built_yet")

    assert (
        discovery.get_top_values(load_missing_table, "color", 3, default=shirts)
        is shirts
    )
    with pytest.raises(AnalysisException):
        discovery.get_top_values(load_missing_table, "color", 3)


def test_generate_series_starts_at_one(spark):
    assert values(generate_series(spark, 3), "generated_number") == [1, 2, 3]
    with pytest.raises(ValueError):
        generate_series(spark, 0)


@pytest.mark.parametrize(
    ("unit", "end", "expected"),
    [
        ("day", date(2024, 2, 2), [date(2024, 1, 31), date(2024, 2, 1)]),
        ("week", date(2024, 2, 12), [date(2024, 1, 31), date(2024, 2, 7)]),
        (
            "month",
            date(2024, 4, 1),
            [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)],
        ),
        ("year", date(2025, 1, 1), [date(2024, 1, 31)]),
        (
            "hour",
            datetime(2024, 1, 31, 2),
            [datetime(2024, 1, 31), datetime(2024, 1, 31, 1)],
        ),
    ],
)
def test_spine_has_one_period_per_boundary_crossed(spark, unit, end, expected):
    assert (
        values(Spine(unit, date(2024, 1, 31), end).periods(spark), f"date_{unit}")
        == expected
    )


@pytest.mark.parametrize(
    ("unit", "end"), [("day", date(2024, 1, 1)), ("moon", date(2025, 1, 1))]
)
def test_spine_rejects_empty_range_and_unknown_unit(unit, end):
    with pytest.raises(ValueError):
        Spine(unit, date(2024, 1, 1), end)


def test_fill_spine_assigns_rows_to_periods_starting_mid_month():
    days = [
        date(2025, 1, 14),
        date(2025, 2, 14),
        date(2025, 3, 15),
        date(2025, 4, 15),
        None,
    ]
    spine = Spine("month", date(2025, 1, 15), date(2025, 4, 15))
    counts = fill_spine(column("day date", *days), "day", spine, {"n": count("*")})
    assert rows(counts) == [
        (date(2025, 1, 15), 1),
        (date(2025, 2, 15), 0),
        (date(2025, 3, 15), 1),
    ]


def test_histogram_includes_unbounded_and_empty_buckets():
    amounts = column("amount decimal(6,2)", Decimal(-1), Decimal(5), Decimal(10), None)
    histogram = build_histogram(
        amounts, "amount", Decimal(0), Decimal(10), 2, {"n": count("*")}
    )
    assert rows(histogram) == [
        (0, None, 0, 1),
        (1, 0, 5, 0),
        (2, 5, 10, 1),
        (3, 10, None, 1),
    ]


def test_count_active_per_day_matches_brute_force():
    rng = Random(1)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(40)]
    ranges = [(rng.randrange(25), *rng.choices([*days, None], k=2)) for _ in range(120)]
    df = table("id int, first date, after date", *ranges)

    def get_active_keys(day: date) -> set:
        return {
            key
            for key, start, end in ranges
            if start and start <= day < (end or date.max)
        }

    counts = count_active_per_day(
        df, "id", "first", "after", days[5], days[35], "active"
    )
    assert rows(counts) == [(day, len(get_active_keys(day))) for day in days[5:35]]
