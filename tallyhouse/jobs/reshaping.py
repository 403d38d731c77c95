"""Jobs that reshape raw tables: deduplication, pivots, unions, projections and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    startswith,
    trim,
    when,
)

from tallyhouse.functions.hashing import NULL_PLACEHOLDER, surrogate_key
from tallyhouse.functions.text import ascii_lower, is_blank, slug
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.discovery import get_top_values
from tallyhouse.operators.projection import nullify_empty, star
from tallyhouse.operators.reshape import pivot_columns, dynamic_pivot, unpivot
from tallyhouse.operators.union import union_relations
from tallyhouse.sources.feeds import Clients
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest visit per client and customer, with all columns."""
    visits = read_table(spark, data_dir, "web_visits")
    latest_first = [desc_nulls_last("visited_at"), desc("visit_id")]
    return deduplicate(visits, ["client_id", "customer_id"], latest_first)


def pivot_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot client A's order record counts by status and by channel, one row per customer."""
    status_counts = pivot_columns(
        "order_status",
        ["COMPLETED", "PENDING", "CANCELLED"],
        prefix="n_",
        slug_names=True,
    )
    channel_prefix_counts = pivot_columns(
        ascii_lower("channel"), ["web", "mobile"], compare=startswith, suffix="_orders"
    )
    channel_counts = pivot_columns(
        "channel", ["Partner's Shop"], suffix="_orders", slug_names=True
    )
    completed_days = pivot_columns(
        "order_status",
        {"COMPLETED": "completed_days"},
        aggregate=count_distinct,
        then_value=col("order_date"),
        else_value=None,
    )
    orders = read_table(spark, data_dir, "client_a_orders")
    return orders.groupBy("customer_id").agg(
        *status_counts, *channel_prefix_counts, *channel_counts, *completed_days
    )


def pivot_discovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot client A's product record counts by load date and category, persist, then unpivot."""
    products = read_table(spark, data_dir, "client_a_products")
    dated_products = products.withColumn("load_date", col("loaded_at").cast("date"))
    category_label = when(
        ~is_blank("category"), concat(lit("n_"), slug(trim("category")))
    )
    pivoted_df = dynamic_pivot(dated_products, ["load_date"], category_label)
    stored_df = TableStore(spark).overwrite("products_per_category", pivoted_df)
    return unpivot(
        stored_df,
        ["load_date"],
        cast_to="bigint",
        field_name="column_name",
        value_name="row_count",
    )


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each billing period's attributes into name/value rows."""
    periods = read_table(spark, data_dir, "subscription_periods")
    return unpivot(
        periods,
        keep=["subscription_id", "valid_from"],
        remove=["client_id", "customer_id"],
        value_name="field_value",
    )


def union_customer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all clients' raw customer tables by column name, allowing missing columns."""
    tables = [feed.table for feed in Clients.default().feeds("customers")]
    return union_relations(
        {table: read_table(spark, data_dir, table) for table in tables},
        exclude=["source_file", "row_seq"],
        column_types={"loaded_at": "date"},
        where="customer_id IS NOT NULL",
    )


def select_except_nullify(
    spark: SparkSession,
    data_dir: str,
    exclude: Sequence[str] = ("latitude", "longitude"),
) -> DataFrame:
    """Select and prefix all visit columns except ``exclude``, converting empty strings to null."""
    visits = read_table(spark, data_dir, "web_visits")
    return nullify_empty(visits.select(star(visits, exclude, prefix="v_")))


def hash_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[Column | str] = (
        "client_id",
        "order_id",
        "customer_id",
        "order_date",
    ),
    null_placeholder: str = NULL_PLACEHOLDER,
) -> DataFrame:
    """Hash each raw order into a surrogate key and a legacy key that conflates null and empty."""
    orders_by_client = {
        feed.client_id: read_table(spark, data_dir, feed.table, feed.schema)
        for feed in Clients.default().feeds("orders")
    }
    return union_relations(orders_by_client, source_column="client_id").select(
        "client_id",
        "source_file",
        "row_seq",
        surrogate_key(fields, null_placeholder).alias("surrogate_key"),
        surrogate_key(fields, null_placeholder="").alias("legacy_key"),
    )


def top_column_values(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    default: DataFrame | None = None,
) -> DataFrame:
    """Return client A's top customer IDs by completed order record count, to identify hot keys."""
    return get_top_values(
        lambda: read_table(spark, data_dir, "client_a_orders"),
        "customer_id",
        count,
        where="order_status = 'COMPLETED'",
        default=default,
    )
