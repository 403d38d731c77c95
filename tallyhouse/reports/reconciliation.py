"""Reconcile amounts across sources.

Both sides are aggregated to one row per key before joining to avoid join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import is_true
from tallyhouse.functions.parsing import TOTAL_TYPE
from tallyhouse.functions.text import is_blank
from tallyhouse.models.facts import ORDER_KEY, line_amount
from tallyhouse.models.staging import has_status, line_dedup_key
from tallyhouse.operators.dedup import flag_duplicates
from tallyhouse.sources.documents import is_line_item
from tallyhouse.sources.feeds import LINE_ARRIVAL_ORDER


def mismatched_transactions(
    line_fact: DataFrame, transaction_fact: DataFrame
) -> DataFrame:
    """Return transactions with mismatched line, header or payment amounts, or multiple headers."""
    join_keys = ["client_key", "transaction_id"]
    line_totals = line_fact.groupBy(join_keys).agg(
        F.sum("line_total").alias("line_amount")
    )
    header_totals = transaction_fact.groupBy(join_keys).agg(
        count("*").alias("header_rows"),
        F.sum("total_line_amount").alias("header_amount"),
        F.max("payment_amount").alias("payment_amount"),
    )
    compared = line_totals.join(header_totals, join_keys).select(
        *join_keys,
        "header_rows",
        "line_amount",
        "header_amount",
        "payment_amount",
        (col("line_amount") != col("header_amount")).alias("totals_differ"),
        is_true(col("line_amount") != col("payment_amount")).alias("payment_differs"),
    )
    return compared.where("totals_differ OR payment_differs OR header_rows > 1")


def order_settlement(staged_lines: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Return each order's line, settled and refunded amounts and its reconciliation ``outcome``."""
    has_order = ~is_blank("order_id")
    amount = col("amount").cast(TOTAL_TYPE)
    line_totals = (
        staged_lines.where(has_order)
        .groupBy(*ORDER_KEY)
        .agg(or_zero(F.sum(F.abs(line_amount()))).alias("line_amount"))
    )
    payment_totals = (
        staged_payments.where(has_order)
        .groupBy(*ORDER_KEY)
        .agg(
            or_zero(F.sum(when(has_status("SETTLED"), amount))).alias("settled_amount"),
            F.sum(when(has_status("REFUNDED"), F.abs(amount))).alias("refunded_amount"),
            count("*").alias("payment_count"),
        )
    )
    outcome = (
        when(col("line_amount").isNull(), "no_lines")
        .when(col("payment_count").isNull(), "no_payment")
        .when(col("settled_amount") == col("line_amount"), "matched")
        .when(col("settled_amount") < col("line_amount"), "underpaid")
        .otherwise("overpaid")
    )
    measures = ("line_amount", "settled_amount", "refunded_amount", "payment_count")
    return line_totals.join(payment_totals, list(ORDER_KEY), "full").select(
        *ORDER_KEY,
        *(or_zero(name).alias(name) for name in measures),
        outcome.alias("outcome"),
    )


def document_reconciliation(batches: DataFrame, contents: DataFrame) -> DataFrame:
    """Reconcile the line counts and amounts read with those loaded, per parsed document.

    ``lines_read = lines_without_id + lines_repeated + lines_loaded`` and
    ``amount_loaded = amount_read - amount_dropped + sign_adjustment``, where the adjustment comes
    from taking the absolute value of each loaded line's amount.
    """
    document_key = ["client_id", "source_file"]
    amount = or_zero(line_amount())
    has_id = ~is_blank("transaction_id")
    is_loaded = has_id & ~col("is_duplicate")
    measures = {
        "lines_read": count("*"),
        "lines_without_id": count_if(~has_id),
        "lines_repeated": count_if(has_id & col("is_duplicate")),
        "lines_loaded": count_if(is_loaded),
        "amount_read": F.sum(amount),
        "amount_dropped": F.sum(when(~is_loaded, amount)),
        "sign_adjustment": F.sum(when(is_loaded, F.abs(amount) - amount)),
        "amount_loaded": F.sum(when(is_loaded, F.abs(amount))),
    }
    lines = flag_duplicates(
        contents.where(is_line_item()), line_dedup_key(), LINE_ARRIVAL_ORDER
    )
    totals = lines.groupBy(document_key).agg(
        count_distinct("txn_pos").alias("with_lines"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return batches.join(totals, document_key, "left").select(
        *document_key,
        "transaction_count",
        (col("transaction_count") - or_zero("with_lines")).alias(
            "transactions_without_lines"
        ),
        *(or_zero(name).alias(name) for name in measures),
    )
