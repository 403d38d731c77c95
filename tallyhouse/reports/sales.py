"""Revenue and customer reports.

``lines`` and ``orders`` are the two flagged fact tables with duplicates removed. Amounts are
signed, and currencies are not converted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    first,
    month,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.arithmetic import rounded_ratio, safe_divide
from tallyhouse.functions.dates import date_of_key, month_name
from tallyhouse.functions.parsing import AMOUNT_TYPE, TOTAL_TYPE, read_date
from tallyhouse.models.dimensions import full_name
from tallyhouse.models.facts import ORDER_KEY
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import get_top_rows
from tallyhouse.operators.projection import group_by_first
from tallyhouse.operators.temporal import lookup_as_of
from tallyhouse.operators.versions import get_end_of_day_versions
from tallyhouse.runtime import materialize
from tallyhouse.sources.feeds import Clients

CONTEXT_COLUMNS = ("client_id", "order_channel", "order_status", "payment_type_key")


def revenue_by_client(
    lines: DataFrame, staged_products: DataFrame, clients: Clients
) -> DataFrame:
    """Return gross revenue per client from non-negative lines whose product has a valid price."""
    valid_lines = _filter_valid_price_lines(
        lines.where("NOT has_missing_sku"), staged_products
    )
    return valid_lines.groupBy(clients.name()).agg(
        F.sum("line_total").alias("gross_revenue")
    )


def revenue_by_month(lines: DataFrame) -> DataFrame:
    """Return monthly revenue by each line's own order date, excluding negative amounts."""
    dated = lines.where("NOT has_negative_amt AND date_key IS NOT NULL")
    monthly = dated.groupBy(_month_start("date_key")).agg(
        F.sum("line_total").alias("revenue")
    )
    return monthly.select(*_month_columns(), "revenue")


def weekly_growth(lines: DataFrame, clients: Clients) -> DataFrame:
    """Return revenue and week-over-week growth per client and calendar week (starting Monday)."""
    weekly = (
        lines.where("NOT has_negative_amt AND order_date IS NOT NULL")
        .groupBy(clients.name(), trunc("order_date", "week").alias("week_start"))
        .agg(F.sum("line_total").alias("revenue"))
    )
    client_window = Window.partitionBy("client_name").orderBy(unix_date("week_start"))
    previous_week_window = client_window.rangeBetween(-7, -7)
    compared = weekly.withColumn(
        "previous_revenue", F.max("revenue").over(previous_week_window)
    )
    change = col("revenue") - col("previous_revenue")
    return compared.withColumn("growth", safe_divide(change, F.abs("previous_revenue")))


def revenue_by_context(
    lines: DataFrame, num_keys: int = len(CONTEXT_COLUMNS)
) -> DataFrame:
    """Return revenue from clean lines, grouped by the first ``num_keys`` :data:`CONTEXT_COLUMNS`."""
    if num_keys > len(CONTEXT_COLUMNS):
        raise ValueError(f"There are only {len(CONTEXT_COLUMNS)} columns to group by.")
    clean_lines = lines.where(
        "NOT (is_duplicate OR has_negative_amt OR has_missing_sku)"
    )
    order_id = when(col("has_order"), col("order_id")).alias("order")
    return group_by_first(
        clean_lines.select(*CONTEXT_COLUMNS, order_id, "line_total"), num_keys
    ).agg(
        F.count("*").alias("line_count"),
        count_distinct("order").alias("order_count"),
        F.sum("line_total").alias("revenue"),
    )


def revenue_by_master(lines: DataFrame, product_map: DataFrame) -> DataFrame:
    """Return revenue per master product, so a product sold by several clients is ranked once."""
    per_product = (
        lines.where("NOT has_negative_amt")
        .groupBy("client_id", "sku")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    )
    return (
        per_product.join(product_map, ["client_id", "sku"])
        .groupBy("master_client_id", "master_sku", "master_name")
        .agg(
            count_distinct("client_id").alias("selling_clients"),
            F.sum("lines").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def revenue_by_tier(
    lines: DataFrame, customer_history: DataFrame, clients: Clients
) -> DataFrame:
    """Return revenue per client and loyalty tier as of the order date. Unknown tiers are null."""
    per_day = (
        lines.where("NOT has_negative_amt")
        .groupBy("client_id", "customer_id", "order_date")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    )
    tiers = get_end_of_day_versions(customer_history, "order_date").select(
        "client_id", "customer_id", "order_date", "loyalty_tier"
    )
    return (
        lookup_as_of(
            materialize(per_day), tiers, ["client_id", "customer_id"], "order_date"
        )
        .groupBy(clients.name(), "loyalty_tier")
        .agg(F.sum("lines").alias("line_count"), F.sum("revenue").alias("revenue"))
    )


def top_customers(
    lines: DataFrame,
    staged_customers: DataFrame,
    staged_products: DataFrame,
    clients: Clients,
    count: int = 10,
) -> DataFrame:
    """Return the top customers by spend on lines with a valid price.

    Customers with the same name within a client are merged.
    """
    spend = F.sum("total_spend").alias("total_spend")
    per_customer = (
        _filter_valid_price_lines(lines, staged_products)
        .groupBy("client_id", "customer_id")
        .agg(F.sum("line_total").alias("total_spend"))
    )
    customer_names = staged_customers.select("client_id", "customer_id", full_name())
    per_name = (
        per_customer.join(customer_names, ["client_id", "customer_id"])
        .groupBy("full_name", clients.name())
        .agg(spend)
        .dropna(subset=["total_spend"])
    )
    order_by = [desc("total_spend"), "client_name", asc_nulls_last("full_name")]
    return get_top_rows(per_name, order_by, count, "spend_rank")


def average_order_value(orders: DataFrame, clients: Clients) -> DataFrame:
    """Return the average value of completed orders per client.

    Orders without lines are counted but excluded from the average.
    """
    completed = orders.where("NOT has_negative_amt AND order_status = 'COMPLETED'")
    average = rounded_ratio(
        F.sum("total_amount"), F.count("total_amount"), TOTAL_TYPE.scale
    )
    return completed.groupBy(clients.name()).agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_revenue"),
        average.cast(TOTAL_TYPE).alias("avg_order_value"),
    )


def monthly_volume(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the transaction count, order count and order revenue per month.

    Each line uses its own date, falling back to its order's date. An order counts once in each
    month in which it has lines, or in its own month if it has none.
    """
    order_values = orders.select(
        *ORDER_KEY,
        col("date_key").alias("order_date_key"),
        struct("order_id", "total_amount").alias("order"),
    )
    joined = lookup(
        lines.select(*ORDER_KEY, "transaction_id", "date_key"), order_values, ORDER_KEY
    )
    combined = joined.withColumn(
        "date_key", coalesce("date_key", "order_date_key")
    ).unionByName(
        orders.where("item_count = 0").select(
            "client_id", "date_key", struct("order_id", "total_amount").alias("order")
        ),
        allowMissingColumns=True,
    )
    # Deduplicate with two grouping sets: one row per transaction and month, one per order and month.
    group_keys = ["month_start", "client_id"]
    deduped = (
        combined.dropna(subset=["date_key"])
        .select(_month_start("date_key"), "client_id", "transaction_id", "order.*")
        .groupingSets(
            [
                [*group_keys, "transaction_id"],
                [*group_keys, "order_id", "total_amount"],
            ],
            *(*group_keys, "transaction_id", "order_id", "total_amount"),
        )
        .count()
    )
    measures = {
        "transaction_count": F.count("transaction_id"),
        "order_count": F.count("order_id"),
        "revenue": F.sum("total_amount"),
    }
    monthly = deduped.groupBy("month_start").agg(
        *(m.alias(name) for name, m in measures.items())
    )
    return monthly.select(*_month_columns(), *measures)


def cohort_lifetime_value(line_fact: DataFrame) -> DataFrame:
    """Return active customers and cumulative value per customer by weekly first-purchase cohort.

    Lines are pre-aggregated per customer and week, so each window partition has at most one row
    per week.
    """
    customer_keys = ("client_key", "customer_id")
    weekly = (
        line_fact.where("NOT unmatched_customer AND NOT unmatched_date")
        .groupBy(*customer_keys, _week_start("date_key"))
        .agg(F.sum("line_total").alias("spend"))
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy(*customer_keys))
        )
    )
    week_offset = (
        (datediff("week_start", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohorts = weekly.groupBy("client_key", "cohort_week", week_offset).agg(
        F.count("*").alias("active_customers"), F.sum("spend").alias("spend")
    )
    cohort_window = Window.partitionBy("client_key", "cohort_week").orderBy(
        "week_offset"
    )
    cohort_size = first("active_customers").over(cohort_window)
    return cohorts.select(
        "client_key",
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "spend",
        safe_divide(F.sum("spend").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def price_variances(staged_lines: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compare each line's price with the list price as of the end of its order date."""
    versions = get_end_of_day_versions(product_history, "order_date").select(
        "client_id",
        "sku",
        "order_date",
        "version_number",
        col("unit_price").alias("list_price"),
    )
    lines = staged_lines.select(
        "client_id",
        "source_file",
        "txn_pos",
        "item_pos",
        "sku",
        read_date("order_date").alias("order_date"),
        "unit_price",
    )
    priced = lookup_as_of(lines, versions, ["client_id", "sku"], "order_date")
    return priced.withColumn(
        "price_gap", (col("unit_price") - col("list_price")).cast(AMOUNT_TYPE)
    )


def _filter_valid_price_lines(
    lines: DataFrame, staged_products: DataFrame
) -> DataFrame:
    valid_skus = staged_products.where("is_price_valid").select("client_id", "sku")
    return lookup(
        lines.where("NOT has_negative_amt"), valid_skus, valid_skus.columns, "left_semi"
    )


def _week_start(date_key: str) -> Column:
    return trunc(date_of_key(date_key), "week").alias("week_start")


def _month_start(date_key: str) -> Column:
    return trunc(date_of_key(date_key), "month").alias("month_start")


def _month_columns() -> list[Column]:
    return [
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        month_name("month_start").alias("month_name"),
    ]
