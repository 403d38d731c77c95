"""Registry of warehouse models by name, with each model's layer and upstream tables.

A model reads only raw tables, intermediate results and models of earlier layers, so models in the
same layer can be built in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tallyhouse.models import (
    dimensions,
    facts,
    flagged_facts,
    history,
    product_master,
    staging,
)
from tallyhouse.operators.union import union_by_name
from tallyhouse.quality import profiling
from tallyhouse.reports import activity, billing, monitors, reconciliation, sales
from tallyhouse.sources.feeds import RECORD_ARRIVAL_ORDER, RECORD_COLUMNS
from tallyhouse.sources.store import Layout, Route, Rows

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Warehouse

LAYERS = ("staging", "dimension", "fact", "summary", "report")
LAYER_GROUPS = {"marts": ("dimension", "fact")}

# Source staging model and surrogate key of each non-static dimension that the facts reference.
SURROGATE_KEY_DIMENSIONS = {
    "dim_customer": ("stg_customer", "customer_key"),
    "dim_product": ("stg_products", "product_key"),
}

LOAD_PERIOD = "_load_period"
LOAD_PERIODS = {
    "day": "date({time})",
    "week": "trunc(date({time}), 'week')",
    "month": "trunc(date({time}), 'month')",
}
# Selects the partitions of the two main fact tables that hold rows with unmatched dimension keys.
UNMATCHED_PARTITION_FILTER = {"_waiting": [1]}
KEYS_PER_PARTITION = 10_000_000


def partition_by_load_period(w: Warehouse, timestamp_expr: str = "loaded_at") -> Layout:
    """Return a layout that partitions rows by load day, week or month."""
    return {LOAD_PERIOD: LOAD_PERIODS[w.load_period].format(time=timestamp_expr)}


def _partition_by_column(name: str) -> Callable[[Warehouse], Layout]:
    return lambda _: {name: name}


def _partition_by_key_range(key: str) -> Callable[[Warehouse], Layout]:
    return lambda _: {"_key_range": f"{key} DIV {KEYS_PER_PARTITION}"}


def _partition_by_client_and_load(
    *unmatched_flags: str,
) -> Callable[[Warehouse], Layout]:
    """Partition unmatched rows separately, so resolving their keys rewrites no matched rows."""
    unmatched_layout = {"_waiting": f"int({' OR '.join(unmatched_flags)})"}
    return lambda w: {
        "client_key": "client_key",
        **partition_by_load_period(w),
        **unmatched_layout,
    }


@dataclass(frozen=True)
class Model:
    """Definition of a named table and how to build it.

    Attributes:
        layer: One of :data:`LAYERS`, or None for an intermediate result that is never published.
        core: Whether the default build includes the model.
        published_as: Builds the model's table and any others published in the same commit.
        layout: Returns the table's partition columns.
        amount: The column totaled in the build summary.
        unmatched: Flag columns the build summary uses to count rows with unmatched dimension keys.
    """

    name: str
    derive: Callable[[Warehouse], DataFrame]
    layer: str | None = None
    core: bool = False
    published_as: Callable[[Warehouse], Mapping[str, Rows]] | None = None
    layout: Callable[[Warehouse], Layout] | None = None
    amount: str | None = None
    unmatched: Sequence[str] = ()

    def tables(self, warehouse: Warehouse) -> Mapping[str, Rows]:
        """Return the tables to write when publishing this model, keyed by name."""
        if self.published_as:
            return self.published_as(warehouse)
        return {self.name: self.derive(warehouse)}


MODELS: dict[str, Model] = {}


def model(layer: str | None = None, **options) -> Callable:
    """Register the decorated function as a model under the function's name."""

    def register(
        derive: Callable[[Warehouse], DataFrame],
    ) -> Callable[[Warehouse], DataFrame]:
        MODELS[derive.__name__] = Model(derive.__name__, derive, layer, **options)
        return derive

    return register


def select_models(selectors: Sequence[str] = (), extended: bool = False) -> list[Model]:
    """Return the named models and the core models of the named layers (all layers by default).

    If ``extended`` is set, also include the non-core models of those layers.
    """
    published = {name: entry for name, entry in MODELS.items() if entry.layer}
    selected = {
        name
        for selector in selectors or LAYERS
        for name in LAYER_GROUPS.get(selector, [selector])
    }
    if unknown := selected - published.keys() - set(LAYERS):
        raise ValueError(f"No such model or layer: {', '.join(sorted(unknown))}.")
    return [
        entry
        for name, entry in published.items()
        if name in selected or (entry.layer in selected and (entry.core or extended))
    ]


# Intermediate results. Those that substitute for a fact return the published table if it exists.
# Otherwise they compute only the columns reports need, without keying and joining every dimension.


def _skip_key_assignment(w: Warehouse, *dimension_names: str) -> Warehouse:
    """Give unbuilt dimensions placeholder keys to avoid a sort when only match status is needed."""
    placeholders = {}
    for name in dimension_names:
        source, key = SURROGATE_KEY_DIMENSIONS[name]
        if name not in w:
            placeholders[name] = w.table(source).select(
                "*", w.clients.key(), lit(0).alias(key)
            )
    return w.using(placeholders)


@model()
def document_contents(w: Warehouse) -> DataFrame:
    readers = {"transactions": staging.document_contents, "sales": staging.sales_lines}
    feeds_by_reader = {read: w.clients.feeds(kind) for kind, read in readers.items()}
    return union_by_name(
        read(feeds, w.raw) for read, feeds in feeds_by_reader.items() if feeds
    )


@model()
def document_batches(w: Warehouse) -> DataFrame:
    return staging.document_batches(w.clients.feeds("transactions"), w.raw)


@model()
def dated_orders(w: Warehouse) -> DataFrame:
    return facts.build_order_context(w.table("stg_orders"), w.calendar)


@model()
def unique_lines(w: Warehouse) -> DataFrame:
    if "fact_lines_flagged" in w:
        return w.table("fact_lines_flagged").where("NOT is_duplicate")
    lines = staging.deduplicate_lines(w.table("document_contents"))
    return flagged_facts.with_line_quality_flags(lines, w.calendar)


@model()
def unique_orders(w: Warehouse) -> DataFrame:
    if "fact_order_summary" in w:
        return w.table("fact_order_summary").where("NOT is_duplicate")
    orders = staging.get_earliest_records(
        flagged_facts.filter_orders_with_id(w.records("orders")), "order_id"
    )
    return flagged_facts.with_order_quality_flags(
        orders, w.table("unique_lines"), w.calendar
    )


@model()
def line_measures(w: Warehouse) -> DataFrame:
    if "fact_orders" in w:
        return w.table("fact_orders")
    return facts.line_measures(w.table("stg_transactions"), w.clients)


@model()
def line_products(w: Warehouse) -> DataFrame:
    if "fact_orders" in w:
        return w.table("fact_orders")
    return dimensions.with_product_key(*w.tables("line_measures", "dim_product"))


@model()
def line_customers(w: Warehouse) -> DataFrame:
    if "fact_orders" in w:
        return w.table("fact_orders")
    return facts.with_customer_and_date_keys(
        *w.tables("line_measures", "dated_orders", "dim_customer")
    )


@model()
def transaction_measures(w: Warehouse) -> DataFrame:
    if "fact_transactions" in w:
        return w.table("fact_transactions")
    return facts.transaction_measures(w.table("stg_transactions"), w.clients)


@model()
def order_statuses(w: Warehouse) -> DataFrame:
    return dimensions.build_status_dimension(w.table("stg_orders"), "order_status")


@model()
def order_channels(w: Warehouse) -> DataFrame:
    return dimensions.build_lookup_dimension(w.table("stg_orders"), "channel")


# Staging


def _orders_and_quarantine(w: Warehouse) -> Mapping[str, Rows]:
    flagged_orders = staging.judged_orders(w.records("orders"))
    is_rejected = col("is_rejected")
    staged_columns = ["client_id", *RECORD_COLUMNS["orders"], *RECORD_ARRIVAL_ORDER]
    routes = {
        "stg_orders": Route(~is_rejected, staged_columns),
        "stg_orders_quarantine": Route(
            is_rejected, flagged_orders.drop("is_rejected").columns
        ),
    }
    return w.store.split(flagged_orders, routes).parts


def _lines_and_quarantine(w: Warehouse) -> Mapping[str, Rows]:
    flagged_lines = staging.stage_lines_with_rejects(w.table("document_contents"))
    routes = {
        "stg_transactions": Route(isnull("reason"), staging.STAGED_LINE_COLUMNS),
        "stg_transactions_quarantine": Route(
            isnotnull("reason"), flagged_lines.columns
        ),
    }
    return w.store.split(flagged_lines, routes).parts


@model("staging", core=True)
def stg_customer(w: Warehouse) -> DataFrame:
    return staging.get_earliest_records(w.records("customers"), "customer_id")


@model("staging", core=True, published_as=_orders_and_quarantine)
def stg_orders(w: Warehouse) -> DataFrame:
    return staging.filter_valid_orders(
        staging.get_earliest_records(w.records("orders"), "order_id")
    )


@model("staging", core=True)
def stg_products(w: Warehouse) -> DataFrame:
    return staging.get_earliest_records(w.records("products"), "sku")


@model("staging", core=True, amount="amount")
def stg_payments(w: Warehouse) -> DataFrame:
    return staging.get_earliest_records(w.records("payments"), "payment_id")


@model("staging", core=True, published_as=_lines_and_quarantine)
def stg_transactions(w: Warehouse) -> DataFrame:
    return staging.stage_lines(w.table("document_contents"))


# Dimensions


def _orders_and_lookups(w: Warehouse) -> Mapping[str, Rows]:
    w = w.reusing("stg_orders").reusing("order_statuses", "order_channels")
    statuses, channels = w.tables("order_statuses", "order_channels")
    return {
        "dim_order": dim_order(w),
        "dim_order_status": statuses,
        "dim_order_channel": channels,
    }


def _map_and_masters(w: Warehouse) -> Mapping[str, Rows]:
    product_map = product_master_map(w)
    master_products = product_master.build_master_dimension(product_map)
    return {"product_master_map": product_map, "dim_product_master": master_products}


@model("dimension", core=True)
def dim_client(w: Warehouse) -> DataFrame:
    return dimensions.build_client_dimension(w.spark, w.clients)


@model("dimension", core=True, layout=_partition_by_key_range("customer_key"))
def dim_customer(w: Warehouse) -> DataFrame:
    return dimensions.build_customer_dimension(w.table("stg_customer"), w.clients)


@model("dimension", core=True, layout=_partition_by_key_range("product_key"))
def dim_product(w: Warehouse) -> DataFrame:
    return dimensions.build_product_dimension(w.table("stg_products"), w.clients)


@model("dimension", core=True)
def dim_date(w: Warehouse) -> DataFrame:
    return w.calendar.dimension(w.spark)


@model("dimension", core=True)
def dim_payment_type(w: Warehouse) -> DataFrame:
    return dimensions.build_payment_type_dimension(w.spark)


@model("dimension")
def dim_payment_status(w: Warehouse) -> DataFrame:
    return dimensions.build_payment_status_dimension(w.table("stg_payments"))


@model("dimension")
def dim_time(w: Warehouse) -> DataFrame:
    return dimensions.build_time_dimension(w.spark)


@model("dimension", published_as=_orders_and_lookups)
def dim_order(w: Warehouse) -> DataFrame:
    inputs = w.tables("stg_orders", "order_statuses", "order_channels")
    return dimensions.build_order_dimension(*inputs, w.clients)


@model("dimension")
def dim_customer_history(w: Warehouse) -> DataFrame:
    return history.build_customer_history(w.records("customers"))


@model("dimension")
def dim_product_history(w: Warehouse) -> DataFrame:
    return history.build_product_history(w.records("products"))


@model("dimension", published_as=_map_and_masters)
def product_master_map(w: Warehouse) -> DataFrame:
    client_ids = [feed.client_id for feed in w.clients.feeds("products")]
    return product_master.build_master_map(w.table("stg_products"), client_ids)


# Facts

_HEADER_FLAGS = ("unmatched_customer", "unmatched_date")
_LINE_FLAGS = (*_HEADER_FLAGS, "unmatched_product")


@model(
    "fact",
    core=True,
    layout=_partition_by_client_and_load(*_LINE_FLAGS),
    amount="line_total",
    unmatched=_LINE_FLAGS,
)
def fact_orders(w: Warehouse) -> DataFrame:
    inputs = w.tables("stg_transactions", "dated_orders", "dim_customer", "dim_product")
    return facts.require_non_null_keys(
        facts.build_line_fact(*inputs, w.clients, "stg_transactions" in w)
    )


@model(
    "fact",
    core=True,
    layout=_partition_by_client_and_load(*_HEADER_FLAGS),
    amount="total_line_amount",
    unmatched=_HEADER_FLAGS,
)
def fact_transactions(w: Warehouse) -> DataFrame:
    inputs = w.tables("stg_transactions", "dated_orders", "dim_customer")
    return facts.require_non_null_keys(facts.build_transaction_fact(*inputs, w.clients))


@model(
    "fact",
    layout=_partition_by_column("client_key"),
    amount="amount",
    unmatched=["unmatched_order"],
)
def fact_payments(w: Warehouse) -> DataFrame:
    payments, orders, customers = w.tables(
        "stg_payments", "dated_orders", "dim_customer"
    )
    orders = orders.where(w.clients.delivers("payments"))
    return facts.require_non_null_keys(
        facts.build_payment_fact(payments, orders, customers, w.clients)
    )


@model("fact", layout=_partition_by_column("client_id"), amount="line_total")
def fact_lines_flagged(w: Warehouse) -> DataFrame:
    contents, *dimension_tables = w.tables(
        "document_contents", "dim_customer", "dim_product"
    )
    inputs = (contents, w.records("orders"), *dimension_tables)
    return flagged_facts.build_flagged_line_fact(*inputs, w.clients, w.calendar)


# Fact summaries


@model("summary", layout=_partition_by_column("client_id"), amount="total_amount")
def fact_order_summary(w: Warehouse) -> DataFrame:
    inputs = w.tables("unique_lines", "dim_customer")
    return flagged_facts.build_flagged_order_fact(
        w.records("orders"), *inputs, w.clients, w.calendar
    )


@model("summary", layout=_partition_by_column("client_key"), amount="total_spend")
def fact_daily_customer(w: Warehouse) -> DataFrame:
    return facts.build_daily_customer_fact(w.table("line_customers"))


@model("summary")
def split_transactions(w: Warehouse) -> DataFrame:
    return facts.find_multi_header_transactions(w.table("fact_transactions"))


@model("summary")
def daily_customer_sketches(w: Warehouse) -> DataFrame:
    return activity.daily_sketches(w.records("orders"))


# Reports


@model("report")
def revenue_by_client(w: Warehouse) -> DataFrame:
    return sales.revenue_by_client(*w.tables("unique_lines", "stg_products"), w.clients)


@model("report")
def revenue_by_month(w: Warehouse) -> DataFrame:
    return sales.revenue_by_month(w.table("unique_lines"))


@model("report")
def weekly_revenue_growth(w: Warehouse) -> DataFrame:
    return sales.weekly_growth(w.table("unique_lines"), w.clients)


@model("report")
def revenue_by_order_context(w: Warehouse) -> DataFrame:
    lines = _skip_key_assignment(w, *SURROGATE_KEY_DIMENSIONS).table(
        "fact_lines_flagged"
    )
    return sales.revenue_by_context(lines)


@model("report")
def master_product_revenue(w: Warehouse) -> DataFrame:
    return sales.revenue_by_master(*w.tables("unique_lines", "product_master_map"))


@model("report")
def revenue_by_tier_as_of(w: Warehouse) -> DataFrame:
    return sales.revenue_by_tier(
        *w.tables("unique_lines", "dim_customer_history"), w.clients
    )


@model("report")
def top_customers_by_spend(w: Warehouse) -> DataFrame:
    return sales.top_customers(
        *w.tables("unique_lines", "stg_customer", "stg_products"), w.clients
    )


@model("report")
def average_order_value(w: Warehouse) -> DataFrame:
    return sales.average_order_value(w.table("unique_orders"), w.clients)


@model("report")
def monthly_volume(w: Warehouse) -> DataFrame:
    return sales.monthly_volume(
        *w.reusing("unique_lines").tables("unique_lines", "unique_orders")
    )


@model("report")
def customer_cohort_value(w: Warehouse) -> DataFrame:
    return sales.cohort_lifetime_value(
        _skip_key_assignment(w, "dim_customer").table("line_customers")
    )


@model("report")
def line_price_as_of(w: Warehouse) -> DataFrame:
    inputs = w.reusing("stg_transactions").tables(
        "stg_transactions", "dim_product_history"
    )
    return sales.price_variances(*inputs)


@model("report")
def active_customers(w: Warehouse) -> DataFrame:
    return activity.active_customers(w.table("daily_customer_sketches"))


@model("report")
def intraday_volume(w: Warehouse) -> DataFrame:
    return activity.intraday_volume(*w.tables("document_batches", "dim_time"))


@model("report")
def refund_summary(w: Warehouse) -> DataFrame:
    inputs = _skip_key_assignment(w, "dim_customer").tables(
        "fact_payments", "dim_payment_type"
    )
    return billing.refunds(*inputs)


@model("report")
def payment_status_summary(w: Warehouse) -> DataFrame:
    return billing.payments_by_status(*w.tables("stg_payments", "dim_payment_status"))


@model("report")
def anomaly_audit(w: Warehouse) -> DataFrame:
    w = _skip_key_assignment(w, *SURROGATE_KEY_DIMENSIONS).reusing("fact_lines_flagged")
    return monitors.anomaly_audit(
        *w.tables("fact_lines_flagged", "fact_order_summary"), w.clients
    )


@model("report")
def orders_without_transactions(w: Warehouse) -> DataFrame:
    return monitors.orders_without_transactions(
        *w.tables("stg_orders", "stg_transactions")
    )


@model("report")
def unmatched_key_monitor(w: Warehouse) -> DataFrame:
    return monitors.unmatched_keys(
        _skip_key_assignment(w, *SURROGATE_KEY_DIMENSIONS).table("fact_orders")
    )


@model("report")
def unmatched_key_worklist(w: Warehouse) -> DataFrame:
    return monitors.unmatched_id_summary(
        _skip_key_assignment(w, *SURROGATE_KEY_DIMENSIONS).table("fact_orders")
    )


@model("report")
def product_coverage(w: Warehouse) -> DataFrame:
    return monitors.product_coverage(
        _skip_key_assignment(w, "dim_product").table("line_products")
    )


@model("report")
def payment_method_usage(w: Warehouse) -> DataFrame:
    inputs = w.tables("dim_payment_type", "stg_transactions", "stg_payments")
    return monitors.payment_method_usage(*inputs)


@model("report")
def fact_grain_reconciliation(w: Warehouse) -> DataFrame:
    inputs = w.reusing("stg_transactions").tables(
        "line_measures", "transaction_measures"
    )
    return reconciliation.mismatched_transactions(*inputs)


@model("report")
def payment_reconciliation(w: Warehouse) -> DataFrame:
    lines, payments = w.tables("stg_transactions", "stg_payments")
    return reconciliation.order_settlement(
        lines.where(w.clients.delivers("payments")), payments
    )


@model("report")
def source_to_fact_reconciliation(w: Warehouse) -> DataFrame:
    return reconciliation.document_reconciliation(
        *w.tables("document_batches", "document_contents")
    )


@model("report")
def source_anomalies(w: Warehouse) -> DataFrame:
    return profiling.count_source_anomalies(w.clients, w.records)


@model("report")
def conflicting_records(w: Warehouse) -> DataFrame:
    return profiling.conflicting_records(w.clients, w.raw)


@model("report")
def source_profile(w: Warehouse) -> DataFrame:
    return profiling.profile_sources(w.clients, w.raw)
