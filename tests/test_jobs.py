"""Test the built-in jobs on the shared tables against reference SQL or expected properties."""

from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import closing
from pathlib import Path

import pytest

from tallyhouse.jobs import marts, sql, staging
from tallyhouse.jobs.listing import JOBS, get_job_description
from tallyhouse.sources.feeds import Clients
from tallyhouse.sources.tables import read_table
from tests.support import DuckDBRunner, Output, sort_rows, rows, started

TESTED_SEPARATELY = {
    "approx_source_profile",
    "approx_active_customers",
    "product_category_suggestions",
    "warehouse_refresh_from_files",
    "warehouse_update_from_files",
    "warehouse_update_from_inbox",
}


@pytest.fixture(scope="module")
def database(data_dir) -> Iterator[DuckDBRunner]:
    with closing(DuckDBRunner(data_dir)) as runner:
        yield runner


@pytest.fixture(scope="module")
def outputs(request, data_dir) -> Iterator[dict[str, Future[Output]]]:
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = [case["job_name"] for case in cases if "job_name" in case]
    with started({name: JOBS[name] for name in job_names}, data_dir) as futures:
        yield futures


def assert_close_in_last_column(estimated: list[tuple], exact: list[tuple]) -> None:
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in sort_rows(exact)
    ]
    assert estimated == expected


def test_source_profile_matches_sql_with_approx_distinct_counts(
    spark, data_dir, database
):
    exact_query = " UNION ALL ".join(
        f"SELECT '{feed.table}', '{name}', count(*), count(*) - count({name}),"
        f" max(length({name})), count(DISTINCT {name}) FROM {feed.table}"
        for feed in Clients.default().csv_feeds()
        for name in feed.columns
    )
    estimated = rows(staging.approx_source_profile(spark, data_dir))
    assert_close_in_last_column(estimated, database.execute(exact_query).fetchall())


def test_category_suggestions_meet_holdout_accuracy_threshold(
    spark, data_dir, database
):
    training_query = (
        "-- uses: stg_products\nSELECT category FROM stg_products WHERE client_id = 'A'"
    )
    labels = {
        label for (label,) in database.execute(training_query).fetchall() if label
    }
    suggestions = rows(marts.product_category_suggestions(spark, data_dir))
    matches = [
        actual == suggested for _, actual, suggested in suggestions if actual in labels
    ]
    assert {suggested for _, _, suggested in suggestions} <= labels
    assert sum(matches) / len(matches) >= 0.8


def test_docs_list_every_job():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name in JOBS
        if f"| `{name}` | {get_job_description(name)} |" not in docs
    ] == []
