"""Tests for the CLI, using the synthetic sample data."""

import pytest

from tallyhouse import cli
from tallyhouse.jobs.__main__ import main as run_job
from tests.sample import CORRECTIONS, write_files


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args: object, status: int = 0) -> str:
        assert cli.main(["--store", warehouse.store.root, *map(str, args)]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_land_build_and_query(run, tmp_path, caplog):
    assert "|client_a_orders|PARTIALLY_LOADED|1|" in run(
        "land", write_files(tmp_path, CORRECTIONS)
    )
    output = run("build", "stg_customer", "dim_customer")
    assert (
        "|dim_customer|dimension|7|" in output
        and "|loyalty_tier|accepted_values|0.00|" in output
    )
    assert "['fact_orders', 'fact_transactions'] still hold old keys" in caplog.text
    assert "|EveLate|" in run(
        "query", "SELECT full_name FROM dim_customer WHERE customer_key = 3"
    )
    assert "dim_customer" in run("tables").split()
    assert len(run("tables", "--unused").split()) == 2


def test_calendar_option_persists_across_runs(run):
    output = run(
        "--calendar", "2024-01-01", "2024-12-31", "build", "dim_date", "--skip-tests"
    )
    assert "|dim_date|dimension|367|" in output
    assert "|dim_date|dimension|367|" in run("build", "dim_date", "--skip-tests")


def test_show_does_not_materialize_model(run):
    assert "|6|4|2|66.7|" in run("show", "product_coverage")
    assert "product_coverage" not in run("tables")


def test_data_quality_failures_exit_with_status_1(run, tmp_path):
    files = {"rates.csv": "code\nEUR\nEUR\n", "tests.toml": 'rates.code = ["unique"]'}
    write_files(tmp_path, files)
    run("seed", "rates", tmp_path / "rates.csv", "code string")
    assert "|unique|1.00|error|" in run(
        "--tests", tmp_path / "tests.toml", "test", status=1
    )
    run("gate", "--strict", status=1)


def test_unknown_model_exits_with_status_2(run, caplog):
    run("show", "fact_ordres", status=2)
    run("build", "fact_ordres", status=2)
    assert caplog.text.count("fact_ordres") == 2


def test_stream_stops_after_processing_available_data(run, warehouse, tmp_path):
    warehouse.table("client_c_orders").write.parquet(str(tmp_path / "client_c_orders"))
    run("stream", "order-health", tmp_path)
    assert "|C|2026-01-05|2|0|0|0|false|" in run("show", "order_feed_health")


def test_builtin_jobs_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    run_job([])
    assert "top_column_values" in capsys.readouterr().out
    run_job(["top_column_values", data_dir, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
