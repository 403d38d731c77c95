"""Fact tables of the star schema.

Rows that fail a dimension lookup are never dropped: they reference the unknown member and are
flagged as unmatched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    try_sum,
)

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import all_of, is_true
from tallyhouse.functions.parsing import TOTAL_TYPE
from tallyhouse.models.dimensions import (
    UNKNOWN_LABEL,
    Calendar,
    coalesce_unknown_key,
    payment_type_key,
    with_customer_key,
    with_product_key,
)
from tallyhouse.models.staging import has_status
from tallyhouse.operators.joins import compare_key_counts, lookup
from tallyhouse.operators.merging import semi_join
from tallyhouse.runtime import materialize
from tallyhouse.sources.feeds import Clients

ORDER_KEY = ("client_id", "order_id")

# Primary key columns of the two main fact tables.
FACT_PRIMARY_KEYS = {
    "fact_orders": ("client_key", "source_file", "txn_pos", "item_pos"),
    "fact_transactions": (
        "client_key",
        "transaction_id",
        "order_id",
        "customer_id",
        "payment_method",
    ),
}


def line_amount() -> Column:
    """Return quantity times unit price, preserving the sign; null if either is missing."""
    return (col("quantity") * col("unit_price")).cast(TOTAL_TYPE)


def build_order_context(staged_orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``date_key`` to staged orders. Facts use the order date, not the document date."""
    return staged_orders.withColumn("date_key", calendar.key("order_date"))


def prune_lookup_tables(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    clients: Clients,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter orders, customers and products to those referenced by a small batch of lines.

    An outer join cannot broadcast the lines, so it would otherwise shuffle the full tables.
    """
    keyed = lines.select("*", clients.key())
    return (
        semi_join(orders, keyed, ORDER_KEY),
        semi_join(customers, keyed, ["client_key", "customer_id"]),
        semi_join(products, keyed, ["client_key", "sku"]),
    )


def line_measures(lines: DataFrame, clients: Clients) -> DataFrame:
    """Compute absolute amounts for staged lines, keeping source values in ``signed_`` columns."""
    return lines.withColumns(
        {
            "client_key": clients.key(),
            "unit_price": F.abs("unit_price"),
            "line_total": F.abs(or_zero(line_amount())),
            "payment_amount": F.abs("payment_amount"),
            "signed_unit_price": col("unit_price"),
            "signed_payment_amount": col("payment_amount"),
        }
    )


def with_customer_and_date_keys(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add customer and date keys and unmatched flags to :func:`line_measures` output."""
    return _fill_unmatched_keys(
        _with_order_keys(lines, orders, customers), "customer", "date"
    )


def build_line_fact(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    clients: Clients,
    is_stored: bool = False,
) -> DataFrame:
    """Build one fact row per staged line item. ``orders`` comes from :func:`build_order_context`.

    Set ``is_stored`` if ``lines`` is persisted and so cheap to read twice. The date and customer
    keys are then looked up once per order and customer, and the full lines are shuffled only once
    to add both.
    """
    keyed = lines.withColumn("client_key", clients.key())
    if is_stored:
        join_keys = [*ORDER_KEY, "customer_id"]
        distinct_keys = lines.select(join_keys).distinct().select("*", clients.key())
        key_map = materialize(
            _with_order_keys(distinct_keys, orders, customers).drop("client_key")
        )
        keyed = lookup(keyed, key_map, join_keys, nulls_match=True)
    else:
        keyed = _with_order_keys(keyed, orders, customers)
    # Compute the measures last to avoid shuffling them in the joins.
    with_measures = line_measures(with_product_key(keyed, products), clients)
    return _fill_unmatched_keys(with_measures, "customer", "date", "product").select(
        "transaction_id",
        "order_id",
        "client_key",
        "customer_key",
        "product_key",
        "date_key",
        payment_type_key(),
        "quantity",
        "unit_price",
        "line_total",
        "payment_amount",
        _coalesce_unknown_label("payment_method").alias("payment_method"),
        "sku",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "unmatched_customer",
        "unmatched_product",
        "unmatched_date",
        "source_file",
        "txn_pos",
        "item_pos",
        "loaded_at",
        "signed_unit_price",
        "signed_payment_amount",
    )


def transaction_measures(lines: DataFrame, clients: Clients) -> DataFrame:
    """Aggregate staged lines by transaction header. Conflicting headers produce separate rows."""
    headers = lines.groupBy(
        *ORDER_KEY, "transaction_id", "customer_id", "payment_method"
    ).agg(
        count("*").alias("item_count"),
        try_sum("quantity").alias("total_quantity"),
        F.abs(or_zero(F.sum(line_amount()))).alias("total_line_amount"),
        F.abs(F.max("payment_amount")).alias("payment_amount"),
        F.max("source_file").alias("source_file"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return headers.select("*", clients.key())


def build_transaction_fact(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, clients: Clients
) -> DataFrame:
    """Build one fact row per transaction header, aggregating lines first to join fewer rows."""
    context = orders.select(*ORDER_KEY, "date_key", "order_status", "channel")
    enriched = lookup(transaction_measures(lines, clients), context, ORDER_KEY)
    return _fill_unmatched_keys(
        with_customer_key(enriched, customers), "customer", "date"
    ).select(
        "transaction_id",
        "order_id",
        "client_key",
        "customer_key",
        "date_key",
        payment_type_key(),
        _coalesce_unknown_label("order_status").alias("order_status"),
        _coalesce_unknown_label("channel").alias("order_channel"),
        col("order_id").isNotNull().cast("bigint").alias("order_count"),
        "item_count",
        "total_quantity",
        "total_line_amount",
        "payment_amount",
        "unmatched_customer",
        "unmatched_date",
        "source_file",
        "loaded_at",
        "customer_id",
        "payment_method",
    )


def find_key_mismatches(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find customer and date keys that appear on a header or on its lines, but not on both."""
    keys = [
        "client_key",
        "transaction_id",
        "order_id",
        "customer_id",
        "customer_key",
        "date_key",
    ]
    return compare_key_counts(lines, headers, keys, ("lines", "headers")).where(
        "lines = 0 OR headers = 0"
    )


def find_multi_header_transactions(headers: DataFrame) -> DataFrame:
    """Find transactions that have more than one row in the header fact."""
    counts = headers.groupBy("client_key", "transaction_id").agg(
        count("*").alias("header_rows")
    )
    return counts.where(col("header_rows") > 1)


def build_payment_fact(
    payments: DataFrame, orders: DataFrame, customers: DataFrame, clients: Clients
) -> DataFrame:
    """Build one row per staged payment, with its signed amount and order's customer and date."""
    context = orders.select(*ORDER_KEY, "date_key", "customer_id", "order_date")
    enriched = lookup(payments.select("*", clients.key()), context, ORDER_KEY)
    return _fill_unmatched_keys(
        with_customer_key(enriched, customers), "customer", "date"
    ).select(
        "payment_id",
        "order_id",
        "client_key",
        "customer_key",
        "date_key",
        payment_type_key(),
        "amount",
        "currency",
        "status",
        is_true(has_status("REFUNDED")).alias("is_refund"),
        "has_negative_amt",
        col("order_date").isNull().alias("unmatched_order"),
        "order_date",
    )


def build_daily_customer_fact(lines: DataFrame) -> DataFrame:
    """Aggregate the line fact into spend, order count and item count per customer and day."""
    return lines.groupBy("client_key", "customer_key", "date_key").agg(
        F.sum("line_total").alias("total_spend"),
        count_distinct("order_id").alias("order_count"),
        count("*").alias("item_count"),
    )


def require_non_null_keys(fact: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails on any null dimension key, so none is ever published."""
    checks = [col(name).isNotNull() for name in fact.columns if name.endswith("_key")]
    return fact.where(
        assert_true(all_of(checks), "A fact row has a null dimension key.").isNull()
    )


def _with_order_keys(
    df: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    with_date_key = lookup(df, orders.select(*ORDER_KEY, "date_key"), ORDER_KEY)
    return with_customer_key(with_date_key, customers)


def _fill_unmatched_keys(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replace null dimension keys with the unknown member's key and flag them as unmatched."""
    keys = {f"{name}_key": coalesce_unknown_key(f"{name}_key") for name in dimensions}
    flags = {f"unmatched_{name}": isnull(f"{name}_key") for name in dimensions}
    return df.withColumns(keys | flags)


def _coalesce_unknown_label(column: str) -> Column:
    return coalesce(column, lit(UNKNOWN_LABEL))
