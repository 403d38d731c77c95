"""Onboard new clients to a warehouse using only their declarative configuration."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.models.dimensions import UNKNOWN_KEY
from tallyhouse.models.staging import read_mapped_records
from tallyhouse.operators.union import union_by_name
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.group_checks import at_least_one
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.feeds import Clients

logger = logging.getLogger(__name__)


def onboard_clients(
    warehouse: Warehouse, new_clients: Clients, delivery: Delivery
) -> Warehouse:
    """Land the new clients' initial files, rebuild the marts and return the updated warehouse.

    A client's configuration can only map to existing columns, so mart schemas are unchanged.
    Surrogate keys are reassigned, as in any full build.
    """
    updated_warehouse = replace(
        warehouse, clients=warehouse.clients.updated(new_clients)
    )
    updated_warehouse.land(delivery, new_clients.feeds())
    for table, column in find_unpopulated_columns(updated_warehouse, new_clients):
        logger.warning(
            "No record of %s gives %s a value; is its mapping right?", table, column
        )
    updated_warehouse.build()
    return updated_warehouse


def find_unpopulated_columns(
    warehouse: Warehouse, clients: Clients
) -> list[tuple[str, str]]:
    """Return (raw table, column) for each CSV mapping that has a source but yields no values.

    Each scan stops at the first value it finds, so checking a correct mapping is cheap.
    """
    violations = []
    for feed in clients.csv_feeds():
        records = read_mapped_records([feed], warehouse.raw)
        violations += [
            at_least_one(records, column).rows.select(
                lit(feed.table).alias("table"), lit(column).alias("column")
            )
            for column, rule in feed.mapping.items()
            if rule.source
        ]
    return sorted(map(tuple, union_by_name(violations).collect())) if violations else []


def summarize_marts_by_client(warehouse: Warehouse) -> DataFrame:
    """Return mart row counts and line totals per client, for verifying a new mapping."""
    one, read = lit(1), warehouse.store.read
    is_matched = ~col("unmatched_customer") & ~col("unmatched_product")
    measures_by_table = {
        "dim_customer": {"customers": (col("customer_key") != UNKNOWN_KEY).cast("int")},
        "dim_product": {"products": (col("product_key") != UNKNOWN_KEY).cast("int")},
        "fact_transactions": {"transactions": one},
        "fact_orders": {
            "lines": one,
            "matched_lines": is_matched.cast("int"),
            "dated_lines": (~col("unmatched_date")).cast("int"),
            "line_amount": col("line_total"),
        },
    }
    measures = [name for columns in measures_by_table.values() for name in columns]
    measure_rows = union_by_name(
        (
            read(table).withColumns(columns).select("client_key", *columns)
            for table, columns in measures_by_table.items()
        ),
        fill_missing=True,
    )
    totals = measure_rows.groupBy("client_key").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    clients = read("dim_client").select(
        "client_key", "client_id", "client_name", "is_active"
    )
    return clients.join(totals, "client_key", "left").withColumns(
        {m: or_zero(m) for m in measures}
    )
