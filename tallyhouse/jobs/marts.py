"""Jobs that build a dimension or fact table from the raw tables, publish it and return its rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import is_blank
from tallyhouse.models import categories, flagged_facts, product_master
from tallyhouse.models.dimensions import Calendar
from tallyhouse.plans.warehouse import RUN_TIME_COLUMN, Warehouse
from tallyhouse.reports import monitors


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with dense surrogate keys, canonical tiers and unknown member."""
    return _publish_model(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with dense surrogate keys and the unknown member."""
    return _publish_model(spark, data_dir, "dim_product")


def dim_date(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the date dimension and its unknown member; return it with daily staged order counts."""
    warehouse = Warehouse.open(spark, data_dir, calendar=calendar)
    dates = warehouse.publish("dim_date").drop(RUN_TIME_COLUMN)
    return monitors.calendar_coverage(dates, warehouse.table("dated_orders"))


def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension with dense surrogate keys and stored status and channel lookups."""
    return _publish_model(spark, data_dir, "dim_order")


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's email, tier and active flag."""
    return _publish_model(spark, data_dir, "dim_customer_history")


def product_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, category, price and active flag."""
    return _publish_model(spark, data_dir, "dim_product_history")


def product_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match client A and client C products by name, with a maximum edit distance of 2."""
    products = Warehouse.open(spark, data_dir).table("stg_products")
    pairs = product_master.match_products_by_name(products, "A", "C")
    return pairs.toDF("sku_a", "sku_c", "name_a", "name_c", "edit_distance")


def dim_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to the master record it shares with matching products of other clients."""
    return _publish_model(spark, data_dir, "product_master_map")


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a client A category for each client C product based on its name."""
    products = (
        Warehouse.open(spark, data_dir).reusing("stg_products").table("stg_products")
    )
    to_classify = products.where("client_id = 'C'").where(
        ~is_blank("sku") & ~is_blank("product_name")
    )
    suggestions = categories.with_suggested_category(
        to_classify, products.where("client_id = 'A'")
    )
    return suggestions.select(
        "sku", col("category").alias("stated_category"), "suggested_category"
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-item fact table with dimension keys, absolute amounts and mismatch flags."""
    lines = _publish_model(spark, data_dir, "fact_orders")
    return lines.drop("signed_unit_price", "signed_payment_amount")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction header fact table and a separate table of multi-header transactions."""
    warehouse = Warehouse.open(spark, data_dir)
    headers = warehouse.publish("fact_transactions")
    warehouse.publish("split_transactions")
    return headers.drop("customer_id", "payment_method")


def fact_lines_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add data quality flags to every line item with an id, preserving duplicates and signs."""
    return _publish_model(spark, data_dir, "fact_lines_flagged").drop(
        *flagged_facts.LINE_CONTEXT
    )


def fact_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add line-item totals and data quality flags to every order record with an id."""
    return _publish_model(spark, data_dir, "fact_order_summary").drop(
        *flagged_facts.ORDER_CONTEXT
    )


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of payments and signed refunds, resolving dimension keys via orders."""
    warehouse = Warehouse.open(spark, data_dir)
    payments_warehouse = replace(
        warehouse, clients=warehouse.clients.delivering("payments")
    )
    payments = warehouse.using(
        {"stg_orders": payments_warehouse.table("stg_orders")}
    ).publish("fact_payments")
    return payments.drop("order_date")


def daily_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily snapshot fact table of spend, orders and items per customer."""
    return _publish_model(spark, data_dir, "fact_daily_customer")


def _publish_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return Warehouse.open(spark, data_dir).publish(model).drop(RUN_TIME_COLUMN)
