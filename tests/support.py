"""Helpers to build test DataFrames and compare Spark results with expected rows or DuckDB."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.jobs import sql
from tallyhouse.runtime import create_literal_df


def table(schema: str, *records: Iterable) -> DataFrame:
    return create_literal_df(SparkSession.active(), records, schema)


def column(schema: str, *column_values: object) -> DataFrame:
    """Create a single-column DataFrame."""
    return table(schema, *([value] for value in column_values))


def rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def values(df: DataFrame, name: Column | str) -> list:
    """Collect one column's values as a sorted list."""
    return [value for (value,) in rows(df, name)]


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last, using floats only as tiebreakers to tolerate rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_maps(
    function: Callable[..., Column], cases: Mapping, types: str = "string"
) -> None:
    """Assert that a column function returns the expected result for each case.

    ``cases`` maps each input (a single value or a tuple of arguments) to its expected result.
    """
    names = [f"argument_{index}" for index, _ in enumerate(types.split())]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in zip(names, types.split())
    )
    input_df = table(
        schema, *(case if isinstance(case, tuple) else [case] for case in cases)
    )
    results = [result for (result,) in input_df.select(function(*names)).collect()]
    assert dict(zip(cases, results)) == cases


class Output(NamedTuple):
    columns: list[str]
    rows: list[tuple]


@contextmanager
def started(
    jobs: Mapping[str, Callable], folder: str
) -> Iterator[dict[str, Future[Output]]]:
    """Run jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(job: Callable) -> Output:
        df = job(spark, folder)
        return Output(df.columns, rows(df))

    spark = SparkSession.active()
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_job, job) for name, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


class DuckDBRunner:
    """Query a folder of tables with in-process DuckDB, materializing each shared SQL file once."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet('{source}')"
            )

    def execute(self, query: str) -> duckdb.DuckDBPyConnection:
        for name in sql.resolve_dependencies(query):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS\n{sql.source(name)}"
            )
        return self.connection.execute(query)

    def assert_gives(self, query: str, output: Output) -> None:
        expected = self.execute(query)
        assert output.columns == [
            column_info[0] for column_info in expected.description
        ]
        assert_same_rows(output.rows, expected.fetchall())

    def close(self) -> None:
        self.connection.close()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
