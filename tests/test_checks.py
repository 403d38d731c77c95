"""Tests for each data quality check, covering both passing and failing rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.quality import group_checks, row_checks, sequence_checks, table_checks
from tallyhouse.quality.finding import Finding
from tallyhouse.quality.suite import DataTest, parse_tests, run_tests
from tests.support import column, rows, table, values


def evaluate_fail_calc(result: Finding) -> int:
    return result.rows.selectExpr(result.fail_calc).first()[0] or 0


@pytest.mark.parametrize(
    ("bounds", "failing"),
    [
        ({}, []),
        ({"min_value": -1, "max_value": 11}, []),
        ({"min_value": -1, "max_value": 11, "inclusive": False}, [-1, 11]),
        ({"min_value": 0}, [-1]),
        ({"min_value": 0, "max_value": "cap - 1"}, [-1, 5]),
    ],
)
def test_accepted_range(bounds, failing):
    df = table("n int, cap int", (-1, None), (5, 5), (11, 20), (None, 0))
    assert values(row_checks.accepted_range(df, "n", **bounds).rows, "n") == failing


def test_null_condition_does_not_fail_check():
    df = table("a int, b int", (0, 1), (1, 1), (None, 1), (None, None))
    assert rows(row_checks.expression_is_true(df, "a + b = 1").rows) == [(1, 1)]
    assert rows(row_checks.expression_is_true(df, "> 0", column="a").rows) == [(0, 1)]
    assert rows(row_checks.values_equal(df, "a", "b").rows) == [(0, 1)]
    assert rows(row_checks.values_equal(df, "a", "b", null_safe=True).rows) == [
        (0, 1),
        (None, 1),
    ]


def test_not_null_and_not_empty_string():
    df = column("text string", "a", "", "  ", "\t", None)
    assert values(row_checks.not_null(df, "text").rows, "text") == [None]
    assert values(row_checks.not_empty_string(df, "text").rows, "text") == ["", "  "]
    assert values(row_checks.not_empty_string(df, "text", False).rows, "text") == [""]


def test_nulls_count_as_duplicates_only_in_composite_keys():
    df = table("a int, b int", (1, 1), (1, 2), (None, 3), (None, 3))
    assert rows(group_checks.unique(df, "a").rows) == [(1, 2)]
    assert rows(group_checks.unique_combination(df, ["a", "b"]).rows) == [(None, 3, 2)]


def test_accepted_and_not_accepted_values():
    df = column("tier string", "GOLD", "gold", "gold", None)
    assert rows(group_checks.accepted_values(df, "tier", ["GOLD"]).rows) == [
        ("gold", 2)
    ]
    assert rows(group_checks.not_accepted_values(df, "tier", ["GOLD", "TIN"]).rows) == [
        ("GOLD", 1)
    ]


def test_at_least_one():
    df = table("shop string, n int", ("a", 1), ("a", None), (None, None))
    assert evaluate_fail_calc(group_checks.at_least_one(df, "n")) == 0
    assert rows(group_checks.at_least_one(df, "n", ["shop"]).rows) == [(None, 1)]
    assert evaluate_fail_calc(group_checks.at_least_one(df.limit(0), "n")) == 1
    assert (
        evaluate_fail_calc(group_checks.at_least_one(df.limit(0), "n", ["shop"])) == 0
    )


def test_not_constant():
    df = table(
        "shop string, n int", ("a", 1), ("a", 2), ("b", 1), ("b", None), ("c", None)
    )
    assert evaluate_fail_calc(group_checks.not_constant(df, "n")) == 0
    assert rows(group_checks.not_constant(df, "n", ["shop"]).rows) == [("b", 1, 2)]


def test_not_null_proportion_bounds_are_inclusive():
    df = column("n int", *[1] * 7, *[None] * 93)
    assert (
        evaluate_fail_calc(group_checks.not_null_proportion(df, "n", 0.07, 0.07)) == 0
    )
    assert rows(group_checks.not_null_proportion(df, "n", 0.08).rows) == [
        (100, 7, 0.07)
    ]
    assert evaluate_fail_calc(group_checks.not_null_proportion(df, "n", 0, 0.06)) == 1
    assert (
        evaluate_fail_calc(group_checks.not_null_proportion(df.limit(0), "n", 0.5)) == 0
    )


def test_recency_by_timestamp_and_by_date():
    df = table(
        "shop string, seen timestamp_ntz",
        ("on time", datetime(2025, 11, 1, 12)),
        ("same day", datetime(2025, 11, 1, 11)),
        ("stale", datetime(2025, 10, 31, 23)),
        ("never", None),
    )

    def get_stale_shops(**options) -> list[str]:
        as_of = datetime(2025, 11, 2, 12)
        result = group_checks.recency(
            df, "seen", "day", 1, as_of, group_by=["shop"], **options
        )
        return values(result.rows, "shop")

    assert get_stale_shops() == ["same day", "stale"]
    assert get_stale_shops(ignore_time=True) == ["stale"]


def test_timestamp_recency_is_independent_of_session_time_zone(spark):
    df = spark.sql("SELECT current_timestamp() - INTERVAL 90 MINUTES AS seen")
    assert evaluate_fail_calc(group_checks.recency(df, "seen", "hour", 2)) == 0
    assert evaluate_fail_calc(group_checks.recency(df, "seen", "hour", 1)) == 1


def test_relationships_count_orphan_rows():
    child_df = column("parent int", 1, 2, 3, 3, None)
    parent_df = column("id int", 1, 1, 2, None)
    assert (
        evaluate_fail_calc(
            table_checks.relationships(child_df, "parent", parent_df, "id")
        )
        == 2
    )
    filtered_result = table_checks.relationships_where(
        child_df, "parent", parent_df, "id", "parent != 3", "id != 2"
    )
    assert rows(filtered_result.rows) == [(2,)]


def test_cardinality_equality():
    a = column("x int", 1, 1, 2, None)
    b = column("y int", 1, 3, None)
    assert rows(table_checks.cardinality_equality(a, "x", b, "y").rows) == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 1),
        ("b", 3, 1),
    ]


def test_row_count_checks_include_unmatched_groups_only_when_strict():
    a = column("g int", 1, 2, 2, 2, 3, 3)
    b = column("g int", 1, 2, 4, 4, 4, 4)
    assert evaluate_fail_calc(table_checks.equal_rowcount(a, b)) == 0
    assert evaluate_fail_calc(table_checks.equal_rowcount(a, b.limit(0))) == 6
    assert evaluate_fail_calc(table_checks.equal_rowcount(a, b, ["g"])) == 2
    assert (
        evaluate_fail_calc(table_checks.equal_rowcount(a, b, ["g"], strict=True)) == 8
    )
    assert evaluate_fail_calc(table_checks.fewer_rows_than(a.limit(5), b)) == 0
    assert evaluate_fail_calc(table_checks.fewer_rows_than(a, b, ["g"])) == 3
    assert (
        evaluate_fail_calc(table_checks.fewer_rows_than(a, b, ["g"], strict=True)) == 5
    )


def test_equality_ignores_duplicates_column_order_and_differences_below_precision():
    a = table(
        "id int, rate double, note string", (1, 0.12341, "a"), *[(None, 2.0, "b")] * 2
    )
    b = table(
        "note string, RATE double, id int", ("other", 0.12344, 1), ("b", 2.0, None)
    )
    assert rows(table_checks.equality(a, b).rows) == [
        ("a_minus_b", 1, 0.12341, "a"),
        ("b_minus_a", 1, 0.12344, "other"),
    ]
    assert (
        evaluate_fail_calc(table_checks.equality(a, b, exclude=["note"], precision=4))
        == 0
    )
    assert (
        evaluate_fail_calc(table_checks.equality(a, b, exclude=["note"], precision=5))
        == 2
    )
    assert (
        evaluate_fail_calc(table_checks.equality(a, b.drop("note"), include=["id"]))
        == 0
    )
    with pytest.raises(ValueError, match="Cannot compare"):
        table_checks.equality(a, b.drop("note"))
    with pytest.raises(ValueError, match="not both"):
        table_checks.equality(a, b, include=["id"], exclude=["note"])


def test_columns_match():
    result = table_checks.columns_match(table("ID int, extra int"), ["id", "lost"])
    assert rows(result.rows) == [("extra", "table"), ("lost", "list")]


def test_sequential_numbers():
    df = table("g int, n bigint", (1, 2), (1, 4), (1, 4), (2, 6), (2, 9), (2, None))
    assert rows(sequence_checks.sequential_values(df, "n", 2).rows) == [(4, 4), (9, 6)]
    assert rows(
        sequence_checks.sequential_values(df, "n", 3, group_by=["g"]).rows, "g", "n"
    ) == [
        (1, 4),
        (1, 4),
    ]
    max_bigint_df = column("n bigint", 2**63 - 1, 2**63 - 1)
    assert (
        evaluate_fail_calc(sequence_checks.sequential_values(max_bigint_df, "n")) == 1
    )


def test_sequential_months():
    df = column(
        "day date",
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2025, 3, 1),
        date(2025, 5, 1),
    )
    result = sequence_checks.sequential_values(df, "day", unit="month")
    assert rows(result.rows) == [(date(2025, 5, 1), date(2025, 3, 1))]


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({"gaps": "allowed"}, ["empty", "open", "overlap"]),
        ({"gaps": "allowed", "zero_length_allowed": True}, ["open", "overlap"]),
        ({"gaps": "not_allowed"}, ["empty", "gap", "open", "overlap"]),
        ({"gaps": "required"}, ["empty", "open", "overlap", "touch"]),
    ],
)
def test_mutually_exclusive_ranges(options, failing):
    next_starts = {"touch": 5, "gap": 6, "overlap": 4}
    ranges = [
        row for g, start in next_starts.items() for row in [(g, 0, 5), (g, start, 9)]
    ]
    df = table(
        "g string, low int, high int", *ranges, ("empty", 3, 3), ("open", 3, None)
    )
    result = sequence_checks.mutually_exclusive_ranges(
        df, "low", "high", ["g"], **options
    )
    assert values(result.rows, "g") == failing


def test_rejects_unknown_gap_mode():
    with pytest.raises(ValueError, match="gap mode"):
        sequence_checks.mutually_exclusive_ranges(
            table("a int, b int"), "a", "b", gaps="some"
        )


def test_suite_reports_status_per_test_and_stores_failures(spark, store):
    tables = {
        "orders": table("id int, total int", (1, 5), (1, -7), (2, -1), (None, 0)),
        "known": column("id int", 1),
    }
    tests = parse_tests("""
        [orders]
        absent = [{ check = "not_null", name = "broken" }]
        id = [
            "unique",
            { check = "not_null", severity = "warn" },
            { check = "relationships", to = "known", field = "id", where = "total > 0" },
        ]
        total = [{ check = "accepted_range", min_value = 0, warn_if = "> 1", error_if = "> 2" }]

        [[orders."*"]]
        check = "expression_is_true"
        expression = "total >= 0"
        fail_calc = "sum(total)"
        """)
    results = run_tests(spark, tests, tables.__getitem__, store)
    assert rows(results, "test_name", "fail_value", "status") == [
        ("accepted_range", Decimal(2), "warn"),
        ("broken", None, "error"),
        ("expression_is_true", Decimal(-8), "error"),
        ("not_null", Decimal(1), "warn"),
        ("relationships", Decimal(0), "pass"),
        ("unique", Decimal(1), "error"),
    ]
    assert "absent" in values(results, "message")[0]
    assert rows(store.read("failures_orders_id_unique")) == [(1, 2)]


def test_rejects_tests_with_colliding_failure_table_names(spark, store):
    colliding_tests = [
        DataTest("orders", "not_null", "id", where=where) for where in ("a", "b")
    ]
    with pytest.raises(ValueError, match="name"):
        run_tests(spark, colliding_tests, lambda _name: column("id int"), store)


@pytest.mark.parametrize(
    "options", [{"check": "looks_fine"}, {"check": "unique", "severity": "x"}]
)
def test_rejects_unknown_check_or_severity(options):
    with pytest.raises(ValueError):
        DataTest("orders", **options)
