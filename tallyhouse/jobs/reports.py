"""Reporting jobs that compute business and monitoring metrics from the raw tables."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.spines import Spine, count_active_per_day
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.reports import billing, sales, web
from tallyhouse.sources.feeds import Clients
from tallyhouse.sources.tables import read_table


def revenue_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue per client, using only clean line items."""
    return Warehouse.open(spark, data_dir).table("revenue_by_client")


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item revenue per calendar month."""
    return Warehouse.open(spark, data_dir).table("revenue_by_month")


def weekly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly line item revenue and week-over-week growth per client."""
    return Warehouse.open(spark, data_dir).table("weekly_revenue_growth")


def revenue_by_order_context(
    spark: SparkSession, data_dir: str, detail: int = 4
) -> DataFrame:
    """Aggregate signed revenue by client, channel, order status and payment type.

    Reads the persisted fact table and groups by the first ``detail`` of these dimensions.
    """
    warehouse = Warehouse.open(spark, data_dir).reusing("dim_customer", "dim_product")
    warehouse.build(["fact_lines_flagged", "fact_order_summary"])
    return sales.revenue_by_context(warehouse.store.read("fact_lines_flagged"), detail)


def master_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per master product, aggregated across client-specific SKUs."""
    return Warehouse.open(spark, data_dir).table("master_product_revenue")


def revenue_by_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the customer's loyalty tier as of the order date."""
    return Warehouse.open(spark, data_dir).table("revenue_by_tier_as_of")


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend across all clients."""
    return Warehouse.open(spark, data_dir).table("top_customers_by_spend")


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and average value of completed orders per client."""
    return Warehouse.open(spark, data_dir).table("average_order_value")


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, order count and order revenue per month."""
    return Warehouse.open(spark, data_dir).table("monthly_volume")


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat purchase metrics and value per customer, by first-purchase week cohort."""
    return Warehouse.open(spark, data_dir).table("customer_cohort_value")


def line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line item's price with the list price as of its order date."""
    return Warehouse.open(spark, data_dir).table("line_price_as_of")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ordering customers per day, week and month from stored daily sketches."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.publish("daily_customer_sketches")
    return warehouse.table("active_customers")


def intraday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time-of-day dimension and return each client's volume by batch creation hour."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.publish("dim_time")
    return warehouse.table("intraday_volume")


def anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all flagged line items and flagged orders."""
    return Warehouse.open(spark, data_dir).table("anomaly_audit")


def orders_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with no matching transaction."""
    return Warehouse.open(spark, data_dir).table("orders_without_transactions")


def unmatched_key_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact lines that reference unknown dimension members, per client and load date."""
    return Warehouse.open(spark, data_dir).table("unmatched_key_monitor")


def unmatched_key_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched customer IDs, SKUs and order IDs referenced by fact lines."""
    return Warehouse.open(spark, data_dir).table("unmatched_key_worklist")


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of fact lines that resolve to a known product."""
    return Warehouse.open(spark, data_dir).table("product_coverage")


def payment_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment type dimension and count mapped and unmapped source payment methods."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.publish("dim_payment_type")
    return warehouse.table("payment_method_usage")


def fact_grain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose line items, header and reported payment do not reconcile."""
    return Warehouse.open(spark, data_dir).table("fact_grain_reconciliation")


def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document's transactions, lines and amounts against the line fact table."""
    return Warehouse.open(spark, data_dir).table("source_to_fact_reconciliation")


def payment_reconciliation(
    spark: SparkSession, data_dir: str, client_id: str = "C"
) -> DataFrame:
    """Return the sales, settled and refunded amounts per order for one client."""
    warehouse = Warehouse.open(
        spark, data_dir, clients=Clients.default().only(client_id)
    )
    return warehouse.table("payment_reconciliation").drop("client_id")


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled, refunded and net amounts per client, month and payment method."""
    return Warehouse.open(spark, data_dir).table("refund_summary")


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment status dimension and return the total amount per status."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.publish("dim_payment_status")
    return warehouse.table("payment_status_summary")


def amount_histogram(
    spark: SparkSession,
    data_dir: str,
    low: Decimal = Decimal(10),
    high: Decimal = Decimal(1010),
    buckets: int = 40,
) -> DataFrame:
    """Count payment records per amount bucket, including underflow and overflow buckets."""
    payments = Warehouse.open(spark, data_dir).records("payments")
    return billing.amount_histogram(payments, low, high, buckets)


def null_safe_billing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing totals and ratios per subscription, handling nulls and division by zero."""
    return billing.subscription_metrics(
        read_table(spark, data_dir, "subscription_periods")
    )


def daily_active_subscriptions(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2026, 1, 1),
) -> DataFrame:
    """Count active subscriptions per day from ``start`` up to ``end``."""
    periods = read_table(spark, data_dir, "subscription_periods")
    return count_active_per_day(
        periods,
        "subscription_id",
        "valid_from",
        "valid_to",
        start,
        end,
        "active_subscriptions",
    )


def hourly_spine_fill(
    spark: SparkSession,
    data_dir: str,
    unit: str = "hour",
    start: datetime = datetime(2025, 11, 1),
    end: datetime = datetime(2026, 1, 8),
) -> DataFrame:
    """Count visits and checkouts per period from ``start`` up to ``end``, zero-filling gaps."""
    return web.traffic(
        read_table(spark, data_dir, "web_visits"), Spine(unit, start, end)
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hosts, path and campaign parameters of each visit."""
    return web.url_parts(read_table(spark, data_dir, "web_visits"))


def url_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, known customers and checkouts per shop host, campaign source and medium."""
    return web.attribution(read_table(spark, data_dir, "web_visits"))


def visit_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each customer's consecutive geolocated visits."""
    return web.travel_distances(read_table(spark, data_dir, "web_visits"))


def visits_within_distance(
    spark: SparkSession, data_dir: str, radius_km: float = 1
) -> DataFrame:
    """Return all visits within ``radius_km`` of each checkout."""
    return web.visits_near_checkouts(
        read_table(spark, data_dir, "web_visits"), radius_km
    )
