"""Data quality reports on flagged anomalies and unmatched keys in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import or_zero, rounded_ratio
from tallyhouse.models.dimensions import (
    PAYMENT_TYPE_KEYS,
    UNKNOWN_KEY,
    UNKNOWN_LABEL,
    coalesce_unknown_key,
    payment_type_key,
)
from tallyhouse.models.facts import ORDER_KEY
from tallyhouse.models.flagged_facts import LINE_FLAGS, ORDER_FLAGS
from tallyhouse.operators.joins import compare_key_counts
from tallyhouse.sources.feeds import Clients


def anomaly_audit(
    flagged_lines: DataFrame, flagged_orders: DataFrame, clients: Clients
) -> DataFrame:
    """Return the anomalous rows of both flagged facts. Line-only flags are null for orders."""

    def select_anomalies(fact: DataFrame, label: str, *columns: str) -> DataFrame:
        anomalies = fact.dropna(subset=["anomaly_notes"])
        return anomalies.select(
            lit(label).alias("fact_table"), clients.name(), *columns
        )

    shared = ("order_id", "anomaly_notes")
    lines = select_anomalies(
        flagged_lines, "transaction", "transaction_id", *shared, *LINE_FLAGS
    )
    orders = select_anomalies(flagged_orders, "order", *shared, *ORDER_FLAGS)
    return lines.unionByName(orders, allowMissingColumns=True)


def orders_without_transactions(
    staged_orders: DataFrame, staged_lines: DataFrame
) -> DataFrame:
    """Return staged orders with no matching line from the same client."""
    line_order_keys = staged_lines.select(*ORDER_KEY).distinct()
    unmatched_orders = staged_orders.join(line_order_keys, list(ORDER_KEY), "left_anti")
    return unmatched_orders.select(
        *ORDER_KEY, "customer_id", "order_date", "order_status"
    )


def unmatched_keys(line_fact: DataFrame) -> DataFrame:
    """Summarize clean lines and lines mapped to unknown members, per client and load date."""
    is_clean = ~col("unmatched_customer") & ~col("unmatched_product")
    return line_fact.groupBy(
        "client_key", col("loaded_at").cast("date").alias("load_date")
    ).agg(
        count("*").alias("line_count"),
        count_if("unmatched_customer").alias("unmatched_customers"),
        count_if("unmatched_product").alias("unmatched_products"),
        count_if("unmatched_date").alias("unmatched_dates"),
        count_if(is_clean).alias("clean_lines"),
        or_zero(F.sum(when(is_clean, col("line_total")))).alias("clean_amount"),
    )


def unmatched_id_summary(line_fact: DataFrame) -> DataFrame:
    """Return the line count and amount per unmatched natural key, for follow-up with clients.

    A missing ``date`` is listed under the ID of the order that should have supplied it.
    """
    natural_keys = {"customer": "customer_id", "product": "sku", "date": "order_id"}
    key_checks = [
        struct(
            col(f"unmatched_{dimension}").alias("is_missing"),
            lit(dimension).alias("missing"),
            col(natural_key).alias("natural_key"),
        )
        for dimension, natural_key in natural_keys.items()
    ]
    return (
        line_fact.select(
            "client_key", "line_total", "loaded_at", inline(array(*key_checks))
        )
        .where("is_missing")
        .groupBy("client_key", "missing", "natural_key")
        .agg(
            count("*").alias("line_count"),
            F.sum("line_total").alias("line_amount"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def product_coverage(line_fact: DataFrame) -> DataFrame:
    """Return the product match counts and rate. The unknown member counts as unmatched."""
    total = count("*")
    matched = count_if(col("product_key") != UNKNOWN_KEY)
    percentage = rounded_ratio(matched.cast("decimal(20,0)") * 100, total, places=1)
    return line_fact.agg(
        total.alias("total_items"),
        matched.alias("matched_products"),
        (total - matched).alias("missing_products"),
        percentage.cast("decimal(4,1)").alias("match_pct"),
    )


def calendar_coverage(date_dim: DataFrame, dated_orders: DataFrame) -> DataFrame:
    """Add ``order_count`` to the date dimension; orders outside it map to the unknown member."""
    counts = dated_orders.groupBy(
        coalesce_unknown_key("date_key").alias("date_key")
    ).count()
    joined = date_dim.join(counts, "date_key", "left")
    return joined.select(*date_dim.columns, or_zero("count").alias("order_count"))


def payment_method_usage(
    payment_types: DataFrame, staged_lines: DataFrame, staged_payments: DataFrame
) -> DataFrame:
    """Count lines and payments per method; ``is_new`` flags methods missing from the dimension."""
    method = coalesce("payment_method", lit(UNKNOWN_LABEL)).alias("payment_method")
    count_names = ("line_count", "payment_count")
    usage = compare_key_counts(
        staged_lines.select(method),
        staged_payments.select(method),
        ["payment_method"],
        count_names,
    )
    return usage.join(
        payment_types.select("payment_method"), "payment_method", "full"
    ).select(
        "payment_method",
        payment_type_key(),
        (~col("payment_method").isin(*PAYMENT_TYPE_KEYS)).alias("is_new"),
        *(or_zero(name).alias(name) for name in count_names),
    )
