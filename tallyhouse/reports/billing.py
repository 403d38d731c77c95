"""Reports on subscriptions and payments."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when

from tallyhouse.functions.arithmetic import (
    or_zero,
    safe_add,
    safe_divide,
    safe_subtract,
)
from tallyhouse.functions.parsing import AMOUNT_TYPE, TOTAL_TYPE
from tallyhouse.models.dimensions import coalesce_unknown_key, with_payment_status
from tallyhouse.models.staging import has_status
from tallyhouse.operators.spines import build_histogram


def subscription_metrics(periods: DataFrame) -> DataFrame:
    """Return totals and ratios per subscription, treating null amounts as 0."""
    net = F.sum(safe_subtract("fee", "discount"))
    unexplained = F.sum(safe_subtract(safe_add("billed", "discount"), "fee", "tax"))
    return periods.groupBy("subscription_id").agg(
        F.sum(safe_add("fee", "tax")).cast(TOTAL_TYPE).alias("gross_amount"),
        net.cast(TOTAL_TYPE).alias("net_amount"),
        unexplained.cast(TOTAL_TYPE).alias("unexplained_amount"),
        safe_divide(net, F.sum("seats")).alias("net_per_seat"),
        safe_divide(F.sum(or_zero("discount")), F.sum("fee")).alias("discount_rate"),
    )


def amount_histogram(
    payments: DataFrame, low: Decimal, high: Decimal, buckets: int
) -> DataFrame:
    """Return the payment count and total for each amount bucket."""
    measures = {
        "payment_count": count("*"),
        "amount_total": F.sum("amount").cast(TOTAL_TYPE),
    }
    histogram = build_histogram(payments, "amount", low, high, buckets, measures)
    bound_columns = ("lower_bound", "upper_bound")
    return histogram.withColumns(
        {name: col(name).cast(AMOUNT_TYPE) for name in bound_columns}
    )


def refunds(payment_fact: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return settled and refunded amounts per client, order month and payment method.

    Refunds are summed by absolute value. Those without an order have a null month.
    """
    amount = col("amount").cast(TOTAL_TYPE)
    settled = or_zero(F.sum(when(has_status("SETTLED"), amount)))
    refunded = or_zero(F.sum(when(col("is_refund"), F.abs(amount))))
    month = trunc("order_date", "month").alias("month_start")
    measures = {
        "refund_count": count_if("is_refund"),
        "settled_amount": settled,
        "refunded_amount": refunded,
        "net_amount": settled - refunded,
        "refund_rate": safe_divide(refunded, settled),
    }
    return (
        payment_fact.groupBy("client_key", month, "payment_type_key")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(payment_types, "payment_type_key")
        .select("client_key", "month_start", "payment_method", *measures)
    )


def payments_by_status(staged_payments: DataFrame, status_dim: DataFrame) -> DataFrame:
    """Return the payment count and total for every member of the status dimension."""
    per_status = (
        with_payment_status(staged_payments)
        .groupBy("payment_status")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    per_status_key = (
        per_status.join(status_dim, "payment_status", "left")
        .groupBy(coalesce_unknown_key("payment_status_key").alias("payment_status_key"))
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )
    return status_dim.join(per_status_key, "payment_status_key", "left").select(
        "payment_status_key",
        "payment_status",
        "is_terminal",
        or_zero("payments").alias("payment_count"),
        or_zero("amount").cast(TOTAL_TYPE).alias("amount_total"),
    )
