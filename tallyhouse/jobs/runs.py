"""Jobs that build, test, refresh or correct a whole warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans import constrained_star, increment, maintenance, order_gate
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import landing
from tallyhouse.sources.deliveries import (
    CSV_DELIVERIES_TABLE,
    CSV_DELIVERIES_SCHEMA,
    INBOUND_FILES_TABLE,
    INBOUND_FILES_SCHEMA,
    TableDelivery,
)
from tallyhouse.sources.feeds import Clients
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    select: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Materialize staging, dimensions and facts, record test results, and summarize each model.

    Test failures do not abort the run. See :meth:`Warehouse.build` for ``select`` and ``run_id``.
    """
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    build_summary = warehouse.build(select, run_id=run_id)
    if models_to_test := warehouse.tested_models(select):
        warehouse.test(models_to_test)
    return build_summary.drop("unmatched_rows")


def warehouse_refresh_from_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest pending CSV files into the raw layer, run a full refresh, and summarize each model."""
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    warehouse.land(_load_pending_files(spark, data_dir), warehouse.clients.csv_feeds())
    return warehouse.build()


def warehouse_update_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, incrementally load pending CSV files, and summarize each model."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.build()
    increment.update(warehouse, _load_pending_files(spark, data_dir))
    return warehouse.summary()


def warehouse_update_from_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, load the shared inbox's records and documents, and summarize each model.

    Misrouted files and files from clients with no configured feeds are recorded but not loaded.
    """
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.build()
    inbox = read_table(spark, data_dir, INBOUND_FILES_TABLE, INBOUND_FILES_SCHEMA)
    increment.update(warehouse, TableDelivery.of_inbox(inbox, warehouse.clients))
    return warehouse.summary()


def warehouse_tests(
    spark: SparkSession, data_dir: str, models: Sequence[str] = ()
) -> DataFrame:
    """Build the marts and return data test results for ``models`` (all models by default)."""
    warehouse = Warehouse.open(spark, data_dir).reusing(
        "stg_transactions", "dated_orders"
    )
    warehouse.build(["dimension", "fact"])
    failures = col("fail_value").cast("bigint").alias("failures")
    return warehouse.test(models).select(
        "model", "column_name", "test_name", failures, "status"
    )


def land_csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending CSV files and report each file's load result and first error location."""
    store = TableStore(spark)
    landing.land_csv(
        _load_pending_files(spark, data_dir), Clients.default().csv_feeds(), store
    )
    return store.read(landing.CSV_HISTORY_TABLE).select(*landing.CSV_HISTORY_COLUMNS)


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending customer files into the dimension and return its rows with change types."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.publish("dim_customer")
    pending_files = _load_pending_files(spark, data_dir)
    (records,) = maintenance.read_delivery_records(
        warehouse, pending_files, "customers"
    )
    changes = maintenance.upsert_customers(warehouse, records)
    return (
        warehouse.table("dim_customer")
        .select(
            "customer_key", "client_key", "customer_id", *maintenance.TRACKED_ATTRIBUTES
        )
        .join(changes, "customer_key", "left")
        .fillna({"change_type": "unchanged"})
    )


def fact_late_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving customers and corrected order dates to fact lines; return the repairs."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.publish("dim_customer")
    warehouse.publish("fact_orders")
    return maintenance.apply_corrections(
        warehouse, _load_pending_files(spark, data_dir)
    )


def fact_header_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair keys in both the header and line fact tables and return the repaired headers."""
    warehouse = Warehouse.open(spark, data_dir).reusing(
        "stg_transactions", "dated_orders"
    )
    warehouse.build(["dim_customer", "dim_product", "fact"])
    maintenance.apply_corrections(warehouse, _load_pending_files(spark, data_dir))
    return warehouse.table(maintenance.KEY_REPAIR_TABLES["fact_transactions"])


def star_constraint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with constraints enforced, parent tables first; return rejected rows."""
    return constrained_star.load_star(Warehouse.open(spark, data_dir))


def orphan_transaction_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish line items that match a staged order and return quarantined lines with a reason."""
    orphans = order_gate.validate_and_publish_lines(
        Warehouse.open(spark, data_dir), strict
    )
    return orphans.select(
        "client_id",
        "source_file",
        "txn_pos",
        "item_pos",
        "transaction_id",
        "order_id",
        "reason",
    )


def _load_pending_files(spark: SparkSession, data_dir: str) -> TableDelivery:
    files = read_table(spark, data_dir, CSV_DELIVERIES_TABLE, CSV_DELIVERIES_SCHEMA)
    return TableDelivery.of_csv(files, repeats=False)
