"""History (SCD Type 2) dimensions. Unlike staging, they use every incoming record."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import is_blank
from tallyhouse.operators.versions import VersioningSpec

CUSTOMER_VERSIONING = VersioningSpec(
    keys=("client_id", "customer_id"),
    tracked=("email", "loyalty_tier", "is_active"),
    time="loaded_at",
    tie_break=("source_file", "row_seq"),
)
PRODUCT_VERSIONING = VersioningSpec(
    keys=("client_id", "sku"),
    tracked=("product_name", "category", "unit_price", "is_active"),
    time="loaded_at",
    tie_break=("source_file", "row_seq"),
)


def filter_customers_with_id(records: DataFrame) -> DataFrame:
    return records.where(~is_blank("customer_id"))


def build_customer_history(records: DataFrame) -> DataFrame:
    """Build the version history of each customer's email, loyalty tier and active flag."""
    return CUSTOMER_VERSIONING.versions(filter_customers_with_id(records))


def build_product_history(records: DataFrame) -> DataFrame:
    """Build the version history of each product's name, category, list price and active flag."""
    return PRODUCT_VERSIONING.versions(records.where(~is_blank("sku")))
