"""Referential integrity check that every transaction line references a staged order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.text import is_blank
from tallyhouse.models import staging
from tallyhouse.models.facts import ORDER_KEY
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.store import Route

VALID_LINES_TABLE = "lines_with_order"
ORPHAN_LINES_TABLE = "lines_without_order"


class OrphanLinesError(RuntimeError):
    """Raised in strict mode when transaction lines have no matching order."""


def with_orphan_reason(staged_lines: DataFrame, order_records: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a line has no staged order, or null if it has one."""
    is_staged = ~any_of(staging.order_rejection_rules().values())
    orders = staging.get_earliest_records(order_records, "order_id")
    orders = orders.select(*ORDER_KEY, is_staged.alias("_is_staged"))
    reason = (
        when(col("_is_staged"), None)
        .when(is_blank("order_id"), "no_order_id")
        .when(col("_is_staged").isNull(), "order_unknown")
        .otherwise("order_rejected")
    )
    return (
        lookup(staged_lines, orders, ORDER_KEY)
        .withColumn("reason", reason)
        .drop("_is_staged")
    )


def validate_and_publish_lines(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Publish lines with a matching order, and quarantine and return the orphan lines.

    If ``strict`` is set, any orphan line raises :class:`OrphanLinesError` and nothing is published.
    """
    lines = warehouse.table("stg_transactions")
    store = warehouse.store
    flagged_lines = with_orphan_reason(lines, warehouse.records("orders"))
    is_orphan = isnotnull("reason")
    routes = {
        VALID_LINES_TABLE: Route(~is_orphan, lines.columns),
        ORPHAN_LINES_TABLE: Route(is_orphan, flagged_lines.columns),
    }
    split_result = store.split(flagged_lines, routes)
    if strict and (orphan_count := split_result.rows.where(is_orphan).count()):
        raise OrphanLinesError(
            f"{orphan_count} lines have no order; nothing was published."
        )
    store.commit(replace=split_result.parts)
    return store.read(ORPHAN_LINES_TABLE)
