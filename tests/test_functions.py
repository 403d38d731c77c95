"""Tests for column expressions on typical values and edge cases. Emails and URLs are synthetic."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import arithmetic, dates, geo, parsing, text, urls
from tallyhouse.functions.columns import concat_true_flag_names
from tallyhouse.functions.hashing import surrogate_key
from tests.support import assert_maps, table, values


def test_prices_are_parsed_strictly_and_rounded_half_up():
    valid = {
        " 12.345 ": "12.35",
        "-0.005": "-0.01",
        "+.5": "0.50",
        "7.": "7.00",
        "1.5E2": "150.00",
        "9999999999.994": "9999999999.99",
        "0" * 50 + "3": "3.00",
        "0." + "9" * 60: "1.00",
        "0e999999999999": "0.00",
        "5e-999999999": "0.00",
    }
    invalid = [
        None,
        "",
        " ",
        "$4.10",
        "4,10",
        "1e",
        "NaN",
        "1d",
        "\t1",
        "1\n",
        "٣",
        "1e99999",
    ]
    overflowing = ["9999999999.995", "1e10"]
    assert_maps(
        partial(parsing.read_decimal, data_type=parsing.PRICE_TYPE),
        {raw: Decimal(price) for raw, price in valid.items()}
        | dict.fromkeys(invalid + overflowing),
    )


def test_quantities_are_rounded_and_null_on_overflow():
    max_bigint = 2**63 - 1
    cases = {
        "1.5": 2,
        "-2.5": -3,
        "2e3": 2000,
        str(max_bigint): max_bigint,
        str(max_bigint + 1): None,
    }
    assert_maps(parsing.read_integer, cases)


def test_read_date_accepts_only_valid_iso_dates():
    invalid = [
        "2025-02-29",
        "2025-1-5",
        "2025-11-01 junk",
        "2025-11-01T00:00",
        "2025",
        "",
        None,
    ]
    assert_maps(
        parsing.read_date, {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_batch_timestamps_are_parsed_as_utc():
    invalid = [
        "2025-12-01T25:00:00Z",
        "2025-12-01T08:30:00",
        "2025-12-01 08:30:00Z",
        "soon",
    ]
    cases = {"2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert_maps(parsing.read_utc_time, cases)


def test_flags_are_parsed_as_nullable_booleans():
    cases = {
        " YES ": True,
        "1": True,
        "False": False,
        "no": False,
        "y": None,
        "yeſ": None,
    }
    assert_maps(parsing.read_flag, cases | {"": None, None: None})


def test_email_format_validation():
    valid = ["a@b.example", "a.b@c.d.example", "é@ü.example", "a@..b"]
    invalid = [
        None,
        "",
        "a@example",
        "a@",
        "@b.example",
        "a@b.",
        "a@.b",
        "a@b@c.example",
    ]
    with_whitespace = ["a b@c.example", "a@b.example\n", "a@" + "." * 100_000 + " "]
    assert_maps(
        text.is_email,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + with_whitespace, False),
    )


def test_is_blank_matches_null_empty_and_space_only_strings():
    assert_maps(
        text.is_blank, {None: True, "": True, "  ": True, "\t": False, " a": False}
    )


def test_strip_note_truncates_at_consecutive_whitespace():
    cases = {
        "Web   <-- odd": "Web",
        "Pop Up": "Pop Up",
        "Web \tx\ny": "Web",
        None: None,
    }
    assert_maps(text.strip_note, cases)


def test_word_supports_positive_and_negative_positions():
    assert_maps(partial(text.word, position=2), {"a b c": "b", "a  c": "", "a": None})
    assert_maps(
        partial(text.word, position=-1), {"a b c": "c", "a": "a", "a ": "", None: None}
    )


def test_globs_treat_sql_like_wildcards_literally():
    cases = {"in/A_1.xml": True, "A_%.xml": True, "AX1.xml": False, "A_1.XML": False}
    assert_maps(partial(text.matches_glob, pattern="*A_?.xml"), cases)


def test_slug_matches_sanitized_column_name():
    cases = {"!Hell0 world-hi": "hell0_world_hi", "Crème - brûlée": "crme_brle", "": ""}
    assert_maps(text.slug, cases)
    assert {raw: text.sanitize_column_name(raw) for raw in cases} == cases
    assert text.sanitize_column_name("0 days") == "_0_days"


def test_safe_add_and_subtract_treat_null_as_zero():
    operands = [(5, 2, 1), (5, None, 1), (None, 2, None), (None, None, None)]
    assert_maps(arithmetic.safe_add, dict(zip(operands, [8, 6, 2, 0])), "int int int")
    assert_maps(
        arithmetic.safe_subtract, dict(zip(operands, [2, 4, -2, 0])), "int int int"
    )
    with pytest.raises(ValueError):
        arithmetic.safe_add()


def test_division_by_zero_is_null():
    cases = {(1, 4): 0.25, (0, 4): 0.0, (1, 0): None, (1, None): None, (None, 4): None}
    assert_maps(arithmetic.safe_divide, cases, "int int")


def test_safe_abs_returns_null_for_min_bigint():
    assert_maps(
        arithmetic.safe_abs, {-3: 3, 0: 0, -(2**63): None, None: None}, "bigint"
    )


def test_ratios_are_rounded_only_once():
    cases = {
        (Decimal("0.05"), 10): Decimal("0.01"),
        (Decimal("-0.05"), 10): Decimal("-0.01"),
        (Decimal("49999.99"), 10_000_000): Decimal("0.00"),
        (Decimal("1.00"), 0): None,
    }
    assert_maps(
        lambda total, count: arithmetic.rounded_ratio(col(total), col(count), 2),
        cases,
        "decimal(38,2) bigint",
    )


def test_width_bucket_assigns_boundary_values_to_upper_bucket():
    cases = {
        "0.09": 0,
        "0.10": 1,
        "0.29": 2,
        "0.30": 3,
        "0.70": 7,
        "1.09": 10,
        "1.10": 11,
    }
    assert_maps(
        partial(
            arithmetic.width_bucket, low=Decimal("0.1"), high=Decimal("1.1"), buckets=10
        ),
        {Decimal(value): bucket for value, bucket in cases.items()} | {None: None},
        "decimal(6,2)",
    )


def test_surrogate_key_distinguishes_null_from_empty_unless_placeholder_is_empty():
    def md5_hex(value: str) -> str:
        return hashlib.md5(value.encode()).hexdigest()

    cases = {
        ("é", 1): md5_hex("é-1"),
        ("", 1): md5_hex("-1"),
        (None, 1): md5_hex("~-1"),
    }
    assert_maps(lambda *fields: surrogate_key(fields, "~"), cases, "string int")
    assert_maps(
        lambda *fields: surrogate_key(fields, ""),
        {(None, 1): md5_hex("-1")},
        "string int",
    )
    with pytest.raises(ValueError):
        surrogate_key("order_id")


def test_url_hosts():
    cases = {
        "https://shop.example/a?b": "shop.example",
        "shop.example?next=http://other.example/": "shop.example",
        "android-app://example.app": "example.app",
        "HTTP://shop.example": "HTTP:",
        "": "",
        None: None,
    }
    assert_maps(urls.url_host, cases)


def test_url_paths():
    cases = {
        "https://shop.example/a/b#top?c=d": "a/b#top",
        "http://shop.example?a=b": "",
        "shop.example?a=/b?c": "b",
        "http://shop.example": "shop.example",
        None: None,
    }
    assert_maps(urls.url_path, cases)


def test_url_parameters():
    cases = {"x?a=1&src=m&src=n": "m", "x?old_src=m#f": "m#f", "x?src=msrc=n": "m"}
    null_cases = dict.fromkeys(["x?src=&a=1", "x?SRC=m", "x", None])
    assert_maps(partial(urls.url_parameter, name="src"), cases | null_cases)


def test_great_circle_distances():
    miles_per_degree = 3961 * math.pi / 180
    cases = {
        (10.0, 20.0, 10.0, 20.0): 0.0,
        (0.0, 179.5, 0.0, -179.5): pytest.approx(miles_per_degree),
        (89.0, 0.0, 89.0, 180.0): pytest.approx(2 * miles_per_degree),
        (12.0, -94.0, -12.0, 86.0): pytest.approx(180 * miles_per_degree),
        (None, 0.0, 0.0, 0.0): None,
    }
    types = "double double double double"
    assert_maps(geo.haversine_distance, cases, types)
    km_cases = {(0.0, 0.0, 1.0, 0.0): pytest.approx(miles_per_degree * 1.60934)}
    assert_maps(partial(geo.haversine_distance, unit="km"), km_cases, types)
    with pytest.raises(ValueError, match="unit"):
        geo.haversine_distance("a", "b", "c", "d", unit="furlong")


def test_date_keys_round_trip():
    assert_maps(dates.date_key, {date(2025, 12, 31): 20251231, None: None}, "date")
    assert_maps(dates.date_of_key, {20251231: date(2025, 12, 31), -1: None}, "int")


def test_timestamp_arithmetic_ignores_session_dst_transitions():
    before_dst = datetime(2025, 3, 9, 1, 30)
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    add_hour = partial(dates.add_units, count=1, unit="hour")
    assert_maps(add_hour, {before_dst: in_dst_gap}, "timestamp_ntz")
    assert_maps(dates.time_key, {in_dst_gap: 9_000}, "timestamp_ntz")
    assert_maps(
        dates.epoch_micros,
        {datetime(1970, 1, 1, 0, 0, 1, 5): 1_000_005},
        "timestamp_ntz",
    )


def test_concat_true_flag_names_skips_false_and_null_flags():
    flags_df = table(
        "late boolean, odd boolean", (True, True), (False, True), (None, False)
    )
    assert values(flags_df, concat_true_flag_names(["late", "odd"])) == [
        "late|odd",
        "odd",
        None,
    ]
