"""Run declarative data tests and assign each a pass, warn or error status."""

import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from tallyhouse.functions.parsing import TOTAL_TYPE
from tallyhouse.functions.text import sanitize_column_name
from tallyhouse.quality import group_checks, row_checks, sequence_checks, table_checks
from tallyhouse.quality.finding import Finding
from tallyhouse.runtime import create_literal_df, run_in_parallel
from tallyhouse.sources.store import TableStore

logger = logging.getLogger(__name__)

CHECKS: dict[str, Callable[..., Finding]] = {
    check.__name__: check
    for check in (
        row_checks.accepted_range,
        row_checks.expression_is_true,
        row_checks.not_empty_string,
        row_checks.not_null,
        row_checks.values_equal,
        group_checks.accepted_values,
        group_checks.at_least_one,
        group_checks.not_accepted_values,
        group_checks.not_constant,
        group_checks.not_null_proportion,
        group_checks.recency,
        group_checks.unique,
        group_checks.unique_combination,
        sequence_checks.mutually_exclusive_ranges,
        sequence_checks.sequential_values,
        table_checks.cardinality_equality,
        table_checks.columns_match,
        table_checks.equal_rowcount,
        table_checks.equality,
        table_checks.fewer_rows_than,
        table_checks.relationships,
        table_checks.relationships_where,
    )
}

RESULT_SCHEMA = (
    "model string, column_name string, test_name string, fail_value decimal(38,2),"
    " status string, message string"
)

_TABLE_LEVEL_KEY = "*"
_OPTIONS = ("check", "name", "where", "severity", "fail_calc", "warn_if", "error_if")


@dataclass(frozen=True)
class DataTest:
    """Configuration for running a check against a table.

    Attributes:
        arguments: Keyword arguments for the check. ``to`` is a table name, resolved to a DataFrame.
        name: Distinguishes tests that use the same check. Defaults to the check's name.
        where: A SQL filter on the rows to check.
        severity: Set to ``warn`` to prevent check failures from being reported as errors.
        fail_calc: A SQL aggregate over the result rows that overrides the check's failure metric.
        warn_if: A SQL condition appended to the failure metric to trigger a warning, e.g. ``> 10``.
        error_if: Like ``warn_if``, but triggers an error and is evaluated first.
    """

    table: str
    check: str
    column: str | None = None
    arguments: Mapping[str, object] = field(default_factory=dict)
    name: str | None = None
    where: str | None = None
    severity: str = "error"
    fail_calc: str | None = None
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def __post_init__(self):
        if self.check not in CHECKS:
            raise ValueError(f"Unknown check {self.check!r} on {self.table}.")
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"The severity must be 'error' or 'warn', not {self.severity!r}."
            )

    @property
    def label(self) -> str:
        return self.name or self.check

    @property
    def failures_table(self) -> str:
        return sanitize_column_name(
            "_".join(filter(None, ("failures", self.table, self.column, self.label)))
        )

    @property
    def counts_rows(self) -> bool:
        """Whether the failure metric is a simple count of rows matching a condition."""
        return (
            CHECKS[self.check].__module__ == row_checks.__name__ and not self.fail_calc
        )

    def find(self, read_table: Callable[[str], DataFrame]) -> Finding:
        arguments = dict(self.arguments)
        if self.column:
            arguments["column"] = self.column
        if "to" in arguments:
            arguments["to"] = read_table(arguments["to"])
        df = read_table(self.table)
        result = CHECKS[self.check](
            df.where(self.where) if self.where else df, **arguments
        )
        return result._replace(fail_calc=self.fail_calc or result.fail_calc)

    def grade(self, metric: str) -> Column:
        """Return a struct of ``fail_value`` and ``status`` for the column named by ``metric``."""
        return expr(
            f"struct(CAST({metric} AS {TOTAL_TYPE.simpleString()}),"
            f" CASE WHEN {self.severity == 'error'} AND {metric} {self.error_if} THEN 'error'"
            f" WHEN {metric} {self.warn_if} THEN 'warn' ELSE 'pass' END)"
        )


def parse_tests(toml_text: str) -> list[DataTest]:
    """Parse tests from TOML with one section per table and a list of tests per column.

    Each test is a check name or an inline table containing ``check``, :class:`DataTest` options
    and the check's arguments. Table-level tests are listed under the ``"*"`` key::

        [orders]
        order_id = ["unique", { check = "not_null", severity = "warn" }]
        "*" = [{ check = "expression_is_true", expression = "total >= 0" }]
    """
    return [
        _parse_test(table, None if column == _TABLE_LEVEL_KEY else column, entry)
        for table, columns in tomllib.loads(toml_text).items()
        for column, entries in columns.items()
        for entry in entries
    ]


def run_tests(
    spark: SparkSession,
    tests: Sequence[DataTest],
    read_table: Callable[[str], DataFrame],
    failure_store: TableStore | None = None,
) -> DataFrame:
    """Run tests in parallel and return one row per test. A table's row-level checks share a scan.

    A test that raises is reported as an error with a ``message`` and does not stop other tests.
    If ``failure_store`` is set, each test's result rows are written to its ``failures_table``.
    """
    if failure_store is not None and len({test.failures_table for test in tests}) < len(
        tests
    ):
        raise ValueError(
            "Tests of the same column and check each need a name to store failures."
        )
    cached_read = cache(read_table)

    def compute_metrics(batch: Sequence[DataTest]) -> DataFrame:
        first_test = batch[0]
        check_results = [test.find(cached_read) for test in batch]
        if len(batch) > 1:
            counts = (count_if(result.condition) for result in check_results)
            return (
                cached_read(first_test.table)
                .where(first_test.where or "true")
                .agg(*counts)
            )
        df, fail_calc, _ = check_results[0]
        if failure_store is not None:
            df = failure_store.overwrite(first_test.failures_table, df)
        return df.selectExpr(f"coalesce({fail_calc}, 0)")

    def run_batch(batch: Sequence[DataTest]) -> list[tuple]:
        first_test = batch[0]
        names = [f"measure_{index}" for index in range(len(batch))]
        try:
            statuses = (
                compute_metrics(batch)
                .toDF(*names)
                .select(*map(DataTest.grade, batch, names))
            )
            outcomes = [
                (*value_and_status, None) for value_and_status in statuses.first()
            ]
        except Exception as error:
            if len(batch) > 1:
                return [row for test in batch for row in run_batch([test])]
            logger.exception(
                "The test %s of %s could not run.", first_test.label, first_test.table
            )
            outcomes = [(None, "error", str(error))]
        return [
            (t.table, t.column, t.label, *outcome)
            for t, outcome in zip(batch, outcomes)
        ]

    batches: dict[object, list[DataTest]] = {}
    for index, test in enumerate(tests):
        shares_scan = test.counts_rows and failure_store is None
        batches.setdefault(
            (test.table, test.where) if shares_scan else index, []
        ).append(test)
    results = [
        row for rows in run_in_parallel(run_batch, batches.values()) for row in rows
    ]
    return create_literal_df(spark, results, RESULT_SCHEMA)


def _parse_test(table: str, column: str | None, entry: str | dict) -> DataTest:
    arguments = {"check": entry} if isinstance(entry, str) else dict(entry)
    options = {name: arguments.pop(name) for name in _OPTIONS if name in arguments}
    return DataTest(table, column=column, arguments=arguments, **options)
