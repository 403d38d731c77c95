"""Jobs that flatten, clean and profile the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import staging
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import drift
from tallyhouse.quality.table_contract import PRODUCT_CATALOGUE_CONTRACT
from tallyhouse.sources.documents import DocumentReader
from tallyhouse.sources.feeds import RECORD_ARRIVAL_ORDER, RECORD_COLUMNS, DocumentFeed

XML_TABLE = "client_a_transactions_xml"
JSON_TABLE = "client_c_transactions_json"


def xml_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten client A's XML documents into typed line items."""
    documents, feed = _read_documents(spark, data_dir, XML_TABLE)
    return DocumentReader.of(feed).lines(documents)


def json_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten client C's JSON documents into typed line items."""
    documents, feed = _read_documents(spark, data_dir, JSON_TABLE)
    return DocumentReader.of(feed).lines(documents)


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per customer, with parsed name, mapped tier and validated email."""
    return staging.drop_source_position(
        Warehouse.open(spark, data_dir).table("stg_customer")
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first record per order, quarantining those missing a date or customer."""
    return staging.drop_source_position(
        Warehouse.open(spark, data_dir).publish("stg_orders")
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per product, with a typed price and a price validity flag."""
    return staging.drop_source_position(
        Warehouse.open(spark, data_dir).table("stg_products")
    )


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per payment; flag amounts unexplained by a refund or cancellation."""
    return staging.drop_source_position(
        Warehouse.open(spark, data_dir).table("stg_payments")
    )


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all clients' deduplicated lines; quarantine bad documents and lines without an ID."""
    return Warehouse.open(spark, data_dir).publish("stg_transactions")


def table_contract_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product records under the catalogue contract and return each with any violation."""
    warehouse = Warehouse.open(spark, data_dir)
    records = staging.read_mapped_records(
        warehouse.clients.feeds("products"), warehouse.raw
    )
    validated_df = PRODUCT_CATALOGUE_CONTRACT.load(
        records, RECORD_ARRIVAL_ORDER, warehouse.store
    )
    key_columns = ("client_id", "source_file", "row_seq")
    return validated_df.select(*key_columns, *RECORD_COLUMNS["products"], "violation")


def source_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known anomaly types in each raw CSV table, before staging cleanup masks them."""
    return Warehouse.open(spark, data_dir).table("source_anomalies")


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys with conflicting values in each raw CSV table, and what differs."""
    return Warehouse.open(spark, data_dir).table("conflicting_records")


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the raw CSV tables, with approximate distinct counts."""
    return Warehouse.open(spark, data_dir).table("source_profile")


def xml_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every XML element path in client A's documents and whether staging expects it."""
    return drift.profile_element_paths(*_read_documents(spark, data_dir, XML_TABLE))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON key path in client C's documents and whether staging expects it."""
    return drift.profile_element_paths(*_read_documents(spark, data_dir, JSON_TABLE))


def _read_documents(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DocumentFeed]:
    warehouse = Warehouse.open(spark, data_dir)
    feed = warehouse.clients.feed(table)
    return warehouse.raw(feed), feed
