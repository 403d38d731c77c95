"""Fact tables that retain duplicate and invalid rows, with signed values and data quality flags.

Each fact is built in two steps. The first needs no dimensions and is enough for most reports; the
second adds dimension keys, which are null when unmatched, and a summary of the flags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import is_true, concat_true_flag_names
from tallyhouse.functions.parsing import TOTAL_TYPE, read_date
from tallyhouse.functions.text import empty_to_null, is_blank
from tallyhouse.models import staging
from tallyhouse.models.dimensions import (
    Calendar,
    payment_type_key,
    with_customer_key,
    with_product_key,
)
from tallyhouse.models.facts import ORDER_KEY, line_amount
from tallyhouse.operators.dedup import flag_duplicates
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.feeds import LINE_ARRIVAL_ORDER, RECORD_ARRIVAL_ORDER, Clients

LINE_FLAGS = (
    "is_duplicate",
    "has_negative_qty",
    "has_negative_amt",
    "has_missing_date",
    "has_invalid_ref",
    "has_missing_sku",
)
ORDER_FLAGS = (
    "is_duplicate",
    "has_negative_amt",
    "has_missing_date",
    "has_invalid_ref",
)

# Columns stored on the facts for reporting, in addition to keys, amounts and flags.
ORDER_CONTEXT = ("payment_type_key", "order_channel")
LINE_CONTEXT = (
    "customer_id",
    "sku",
    "order_date",
    "has_order",
    "order_status",
    *ORDER_CONTEXT,
)


def with_line_quality_flags(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Add totals, keys and data quality flags to signed lines, using each line's own date."""
    order_date = read_date("order_date")
    return lines.withColumns(
        {
            "order_date": order_date,
            "date_key": calendar.key(order_date),
            "payment_type_key": payment_type_key(default=None),
            "line_total": line_amount(),
            "has_negative_qty": is_true(col("quantity") < 0),
            "has_negative_amt": is_true(least("payment_amount", "unit_price") < 0),
            "has_missing_date": order_date.isNull(),
            "has_missing_sku": empty_to_null("sku").isNull(),
        }
    )


def build_flagged_line_fact(
    contents: DataFrame,
    order_records: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    clients: Clients,
    calendar: Calendar,
) -> DataFrame:
    """Build one fact row per line with a transaction id.

    Lines that staging drops are flagged ``is_duplicate``. Status and channel come from the order's
    earliest record, even if staging rejects it.
    """
    orders = staging.get_earliest_records(
        filter_orders_with_id(order_records), "order_id"
    )
    context = orders.selectExpr(
        *ORDER_KEY, "true AS has_order", "order_status", "channel AS order_channel"
    )
    lines = flag_duplicates(
        staging.filter_lines_with_transaction_id(contents),
        staging.line_dedup_key(),
        LINE_ARRIVAL_ORDER,
    )
    lines = lookup(
        with_line_quality_flags(lines, calendar).select("*", clients.key()),
        context,
        ORDER_KEY,
    )
    keyed = with_product_key(with_customer_key(lines, customers), products)
    is_unmatched = col("customer_key").isNull() | col("product_key").isNull()
    return keyed.withColumn("has_invalid_ref", is_unmatched).select(
        "client_id",
        "source_file",
        "txn_pos",
        "item_pos",
        "transaction_id",
        "order_id",
        "customer_key",
        "product_key",
        "date_key",
        "quantity",
        "unit_price",
        "line_total",
        "payment_amount",
        *LINE_FLAGS,
        concat_true_flag_names(LINE_FLAGS).alias("anomaly_notes"),
        *LINE_CONTEXT,
    )


def filter_orders_with_id(records: DataFrame) -> DataFrame:
    return records.where(~is_blank("order_id"))


def with_order_quality_flags(
    orders: DataFrame, unique_lines: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add line totals and data quality flags to order records.

    Every line repeats its transaction's payment, so each payment is counted once per transaction.
    An order has a payment type only if all its lines have the same one.
    """
    transactions = unique_lines.groupBy(*ORDER_KEY, "transaction_id").agg(
        count("*").alias("items"),
        F.sum("line_total").alias("amount"),
        F.max("payment_amount").alias("payment"),
        _single_value_or_null("payment_type_key"),
    )
    totals = transactions.groupBy(*ORDER_KEY).agg(
        F.sum("items").alias("item_count"),
        F.sum("amount").alias("total_amount"),
        F.sum("payment").cast(TOTAL_TYPE).alias("payment_amount"),
        _single_value_or_null("payment_type_key"),
    )
    return lookup(orders, totals, ORDER_KEY).withColumns(
        {
            "date_key": calendar.key("order_date"),
            "order_channel": col("channel"),
            "item_count": or_zero("item_count"),
            "has_negative_amt": is_true(col("total_amount") < 0),
            "has_missing_date": col("order_date").isNull(),
        }
    )


def build_flagged_order_fact(
    records: DataFrame,
    unique_lines: DataFrame,
    customers: DataFrame,
    clients: Clients,
    calendar: Calendar,
) -> DataFrame:
    """Build one fact row per order record with an id.

    All but the earliest record of each order are flagged ``is_duplicate``.
    """
    orders = flag_duplicates(
        filter_orders_with_id(records), ORDER_KEY, RECORD_ARRIVAL_ORDER
    )
    orders = with_order_quality_flags(orders, unique_lines, calendar).select(
        "*", clients.key()
    )
    keyed = with_customer_key(orders, customers)
    return keyed.withColumn("has_invalid_ref", col("customer_key").isNull()).select(
        "client_id",
        "source_file",
        "row_seq",
        "order_id",
        "order_status",
        "customer_key",
        "date_key",
        "item_count",
        "total_amount",
        "payment_amount",
        *ORDER_FLAGS,
        concat_true_flag_names(ORDER_FLAGS).alias("anomaly_notes"),
        *ORDER_CONTEXT,
    )


def _single_value_or_null(name: str) -> Column:
    """Return the column's value if it is the same for every row in the group, otherwise null."""
    is_constant = (count(name) == count("*")) & (F.min(name) == F.max(name))
    return when(is_constant, F.min(name)).alias(name)
