"""Test deduplication, row numbering, lag/lead and versioning against plain Python results."""

from datetime import date, datetime
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last, desc

from tallyhouse.operators.dedup import deduplicate, flag_duplicates, get_latest_per_key
from tallyhouse.operators.ordering import (
    get_top_rows,
    with_next,
    with_row_number,
    with_previous,
)
from tallyhouse.operators.versions import VersioningSpec, get_end_of_day_versions
from tests.support import assert_rows, column, sort_rows, rows, settings, table

SCHEMA = "key string, arrival int, note string"
VERSIONING = VersioningSpec(
    keys=["id"], tracked=["tier"], time="loaded_at", tie_break=["line"]
)


@pytest.fixture(scope="module", autouse=True)
def several_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = Random(2)
    keys = ["hot"] * 20 + [None, "", *"abcdefghijklmnopqr"]
    arrivals = rng.sample(range(5_000), 5_000)
    return [
        (rng.choice(keys), arrival, rng.choice(["x", None])) for arrival in arrivals
    ]


def groups(records: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sort_rows(records), key=itemgetter(0))]


def test_deduplicate_preserves_nulls_and_removes_exact_duplicates(records):
    deduplicated = deduplicate(table(SCHEMA, *records, *records), ["key"], ["arrival"])
    assert_rows(deduplicated, [group[0] for group in groups(records)])


def test_deduplicate_rejects_empty_key_list():
    with pytest.raises(ValueError):
        deduplicate(table(SCHEMA), [], ["arrival"])


def test_get_latest_per_key_returns_last_row(records):
    latest = get_latest_per_key(table(SCHEMA, *records), ["key"], ["arrival"])
    assert_rows(latest, [group[-1] for group in groups(records)])


def test_flag_duplicates_marks_all_but_first_row_per_key(records):
    flagged = flag_duplicates(table(SCHEMA, *records), ["key"], ["arrival"])
    assert_rows(
        flagged, [(*row, row != group[0]) for group in groups(records) for row in group]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(records, partitions):
    df = table(SCHEMA, *records).repartition(partitions)
    numbered = with_row_number(df, [asc_nulls_last("key"), "arrival"], "n", start=10)
    assert_rows(
        numbered, [(*row, n) for n, row in enumerate(sort_rows(records), start=10)]
    )


def test_row_numbering_handles_duplicates_and_empty_input():
    numbered = with_row_number(column("id int", *[7] * 50), ["id"], "n")
    assert rows(numbered) == [(7, n) for n in range(1, 51)]
    assert rows(with_row_number(column("id int"), ["id"], "n")) == []


@pytest.mark.parametrize(("operator", "step"), [(with_previous, -1), (with_next, 1)])
def test_lag_and_lead_cross_blocks_but_not_groups(records, operator, step):
    result = operator(
        table(SCHEMA, *records), ["key"], ["arrival"], {"neighbour": "arrival"}
    )
    expected = [
        (*row, group[index + step][1] if 0 <= index + step < len(group) else None)
        for group in groups(records)
        for index, row in enumerate(group)
    ]
    assert_rows(result, expected)


def test_lag_without_group_keys_spans_whole_table(records):
    result = with_previous(
        table(SCHEMA, *records), [], ["arrival"], {"before": "arrival"}
    )
    assert rows(result, "arrival", "before") == [
        (n, n - 1 if n else None) for n in range(5_000)
    ]


def test_top_rows_are_ranked_in_order(records):
    ranked = get_top_rows(table(SCHEMA, *records), [desc("arrival")], 3, "rank")
    assert rows(ranked, "rank", "arrival") == [(1, 4_999), (2, 4_998), (3, 4_997)]


def test_versions_track_changes_using_last_record_per_load():
    load_times = [datetime(2025, 11, day) for day in range(1, 6)]
    snapshots = table(
        "id int, loaded_at timestamp_ntz, line int, tier string",
        (1, load_times[0], 1, "gold"),
        (1, load_times[1], 1, "overruled"),
        (1, load_times[1], 2, "gold"),
        (1, load_times[2], 1, None),
        (1, load_times[3], 1, None),
        (1, load_times[4], 1, "gold"),
        (2, load_times[1], 1, None),
    )
    assert rows(VERSIONING.versions(snapshots)) == [
        (1, 1, "gold", load_times[0], load_times[2], False),
        (1, 2, None, load_times[2], load_times[4], False),
        (1, 3, "gold", load_times[4], None, True),
        (2, 1, None, load_times[1], None, True),
    ]


def test_end_of_day_versions_exclude_versions_superseded_same_day():
    snapshots = table(
        "id int, loaded_at timestamp_ntz, line int, tier string",
        (1, datetime(2025, 11, 1, 2), 1, "silver"),
        (1, datetime(2025, 11, 1, 23), 1, "gold"),
        (1, datetime(2025, 11, 2), 1, "tin"),
    )
    end_of_day = get_end_of_day_versions(VERSIONING.versions(snapshots), "day")
    assert rows(end_of_day, "day", "tier") == [
        (date(2025, 11, 1), "gold"),
        (date(2025, 11, 2), "tin"),
    ]


def test_top_rows_when_known_row_count_is_below_limit(spark):
    ranked = get_top_rows(spark.range(8, numPartitions=4), ["id"], 10, "rank")
    assert rows(ranked) == [(number + 1, number) for number in range(8)]
