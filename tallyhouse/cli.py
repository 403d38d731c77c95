"""Land files, build the warehouse, test it and look at its tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.models.dimensions import Calendar
from tallyhouse.plans import increment, maintenance, order_gate
from tallyhouse.plans.catalog import LOAD_PERIODS
from tallyhouse.plans.warehouse import Warehouse, mart_tests
from tallyhouse.quality.suite import parse_tests
from tallyhouse.session import build_session
from tallyhouse.sources import landing, typed_csv
from tallyhouse.sources.deliveries import FolderDelivery
from tallyhouse.sources.feeds import Clients
from tallyhouse.streaming.customers import CustomerHistory
from tallyhouse.streaming.landing import CsvLanding
from tallyhouse.streaming.lines import LineFact
from tallyhouse.streaming.orders import OrderFeedHealth, StagedOrders
from tallyhouse.streaming.payments import PaymentMatches

logger = logging.getLogger("tallyhouse")

EXIT_DATA_ERROR = 1
EXIT_USAGE_ERROR = 2

STREAMS = {
    "csv-landing": CsvLanding,
    "orders": StagedOrders,
    "order-health": OrderFeedHealth,
    "lines": LineFact,
    "customer-history": CustomerHistory,
    "payment-matches": PaymentMatches,
}

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def land(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Land the new files of a folder, and count all files seen so far by their outcome."""
    warehouse.land(_discover_delivery(warehouse, args.folder))
    files = landing.read_load_history(
        warehouse.store, warehouse.clients.feeds("transactions")
    )
    outcome = ["target_table", "status"]
    _show_result(
        files.groupBy(outcome).count().toDF(*outcome, "files").orderBy(outcome), args
    )


def seed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace a table by a well-formed CSV file with declared column types."""
    _show_result(
        typed_csv.load_typed_csv(warehouse.store, args.table, args.path, args.schema),
        args,
    )


def build(warehouse: Warehouse, args: argparse.Namespace) -> int | None:
    """Build models layer by layer, publish them together and run their tests."""
    _show_result(warehouse.build(args.select, args.extended, args.run_id), args)
    tested = (
        [] if args.skip_tests else warehouse.tested_models(args.select, args.extended)
    )
    return _report_test_results(warehouse.test(tested), args) if tested else None


def update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Land the new files of a folder and add their rows to the built marts, without a rebuild."""
    increment.update(warehouse, _discover_delivery(warehouse, args.folder))
    _show_result(warehouse.summary(), args)


def test(warehouse: Warehouse, args: argparse.Namespace) -> int | None:
    """Run the declared data tests and record their results."""
    return _report_test_results(warehouse.test(args.models, args.store_failures), args)


def gate(warehouse: Warehouse, args: argparse.Namespace) -> int | None:
    """Publish the lines that have an order, and quarantine the others."""
    try:
        orphans = order_gate.validate_and_publish_lines(warehouse, args.strict)
    except order_gate.OrphanLinesError as error:
        logger.error("%s", error)
        return EXIT_DATA_ERROR
    _show_result(orphans.groupBy("client_id", "reason").count(), args)
    return None


def repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply a folder's late customers and order dates to the marts, keeping their keys."""
    delivery = _discover_delivery(warehouse, args.folder)
    _show_result(maintenance.apply_corrections(warehouse, delivery), args)


def stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a table current from the raw rows that appear in an inbox."""
    STREAMS[args.job](warehouse, args.inbox).start(args.every).awaitTermination()


def show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a stored table, or derive and print any model."""
    _show_result(warehouse.table(args.table), args)


def query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables."""
    warehouse.register_views()
    _show_result(warehouse.spark.sql(args.sql), args)


def compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite a table that has grown by many small loads into files of a good size."""
    warehouse.store.compact(args.table)


def tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the stored tables, or the folders that they no longer use."""
    for line in (
        warehouse.store.unused_folders() if args.unused else warehouse.store.names()
    ):
        print(line)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for faulty data and 2 for a faulty request."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return args.command(_open(args), args) or 0
    except (FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return EXIT_USAGE_ERROR


def _open(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(
        build_session(args.master),
        args.raw,
        args.store,
        clients=(
            Clients.from_toml(args.clients.read_text())
            if args.clients
            else Clients.default()
        ),
        calendar=Calendar(*args.calendar) if args.calendar else None,
        tests=parse_tests(args.tests.read_text()) if args.tests else mart_tests(),
        load_period=args.load_period,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    option = parser.add_argument
    option("--store", required=True, help="the folder that holds the warehouse")
    option("--raw", help="a folder of raw Parquet tables that were landed elsewhere")
    option(
        "--clients",
        type=Path,
        help="a TOML file of clients, instead of the packaged one",
    )
    option(
        "--tests",
        type=Path,
        help="a TOML file of data tests, instead of the packaged one",
    )
    option(
        "--calendar",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the days to report on; by default those of the last build",
    )
    option(
        "--load-period",
        choices=LOAD_PERIODS,
        default=Warehouse.load_period,
        help="the loads that share a partition of a newly built fact or stream table",
    )
    option("--master", help="the Spark master, unless spark-submit gives it")
    option("--rows", type=int, default=50, help="how many rows of a result to print")
    commands = parser.add_subparsers(required=True, metavar="command")

    def options_of(command: Command) -> Callable:
        summary = command.__doc__
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    options_of(land)("folder")
    options_of(update)("folder")

    option = options_of(seed)
    option("table")
    option("path")
    option("schema", help="names and types, such as 'code string, rate decimal(9,4)'")

    option = options_of(build)
    option(
        "select", nargs="*", help="models or layers; by default the whole star schema"
    )
    option(
        "--extended",
        action="store_true",
        help="also build histories, summaries and reports",
    )
    option("--run-id", help="repeat a stopped build's id to resume it")
    option("--skip-tests", action="store_true")

    option = options_of(test)
    option("models", nargs="*")
    option(
        "--store-failures", action="store_true", help="keep each test's failing rows"
    )

    options_of(gate)(
        "--strict", action="store_true", help="publish nothing if there is an orphan"
    )
    options_of(repair)("folder")

    option = options_of(stream)
    option("job", choices=STREAMS)
    option("inbox", help="holds one folder of Parquet files per raw table")
    option(
        "--every", help="an interval such as '1 minute'; by default stop once caught up"
    )

    options_of(show)("table")
    options_of(query)("sql")
    options_of(compact)("table")
    options_of(tables)("--unused", action="store_true")
    return parser


def _discover_delivery(warehouse: Warehouse, folder: str) -> FolderDelivery:
    return FolderDelivery.found_in(
        warehouse.spark, folder, warehouse.clients, warehouse.run_time
    )


def _show_result(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.rows, truncate=60)


def _report_test_results(results: DataFrame, args: argparse.Namespace) -> int | None:
    _show_result(results, args)
    return None if results.where("status = 'error'").isEmpty() else EXIT_DATA_ERROR
