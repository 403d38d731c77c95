"""Incrementally load a delivery into a built warehouse without reprocessing existing data.

The core models match the result of landing the delivery and running a full rebuild, except that
existing dimension members keep their surrogate keys and new keys continue from the maximum. This
also holds for a backdated delivery, whose records replace existing ones. New rows are appended,
and a partition is rewritten only if one of its rows changes. Raw, staging and mart tables are
updated in one atomic commit, so an interrupted update is safe to rerun.
"""

import operator
from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.models import facts, staging
from tallyhouse.models.dimensions import UNKNOWN_KEY
from tallyhouse.models.facts import ORDER_KEY
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import prefiltered_semi_join, new_firsts, semi_join
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.union import union_by_name
from tallyhouse.plans.catalog import (
    MODELS,
    SURROGATE_KEY_DIMENSIONS,
    UNMATCHED_PARTITION_FILTER,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.runtime import (
    create_literal_df,
    run_in_parallel,
    materialize,
    scratch_scope,
)
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.feeds import LINE_ARRIVAL_ORDER, RECORD_ARRIVAL_ORDER
from tallyhouse.sources.store import Rows, Upsert

Changes = Mapping[str, Upsert]

# Natural key of each staging model that drops duplicates without quarantining them.
_NATURAL_KEYS = {
    "stg_customer": "customer_id",
    "stg_products": "sku",
    "stg_payments": "payment_id",
}
_TRANSACTION_KEY = ("client_key", "transaction_id")


@scratch_scope()
def update(warehouse: Warehouse, delivery: Delivery) -> None:
    """Land a delivery's new files and incrementally update staging and the core marts."""
    landed = warehouse.load(delivery)
    if not landed:
        return
    arrivals = warehouse.using(_read_new_raw_rows(warehouse, landed))
    contents = materialize(
        staging.stage_lines_with_rejects(arrivals.table("document_contents"))
    )
    tasks = [
        partial(_compute_staging_changes, arrivals, model) for model in _NATURAL_KEYS
    ]
    tasks += [
        partial(_compute_order_changes, arrivals),
        partial(_first_lines, warehouse, contents),
    ]
    changes = ChainMap(*run_in_parallel(operator.call, tasks))
    rejected = {"stg_transactions_quarantine": contents.where("reason IS NOT NULL")}
    with warehouse.draft() as (draft, _):
        draft.store.commit(append={**landed, **rejected}, upsert=changes)
        draft.store.commit(upsert=_compute_fact_changes(draft, changes))


def _read_new_raw_rows(
    warehouse: Warehouse, landed: Mapping[str, Rows]
) -> dict[str, DataFrame]:
    return {
        feed.table: (
            warehouse.store.read_written(landed[feed.table])
            if feed.table in landed
            else create_literal_df(warehouse.spark, [], feed.schema)
        )
        for feed in warehouse.clients.feeds()
    }


def _get_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    return materialize(
        new_firsts(
            incoming, prefiltered_semi_join(existing, incoming, keys), keys, order_by
        )
    )


def _compute_staging_changes(arrivals: Warehouse, model: str) -> Changes:
    """Return upserts for a staging model and its dimension. ``arrivals`` has only new raw rows."""
    existing = arrivals.store.read(model)
    keys = ["client_id", _NATURAL_KEYS[model]]
    upsert_rows = _get_rows_to_upsert(
        MODELS[model].derive(arrivals), existing, keys, RECORD_ARRIVAL_ORDER
    )
    return {model: Upsert(upsert_rows, keys)} | {
        dimension: _build_dimension_upsert(arrivals, dimension, upsert_rows)
        for dimension, (source, _) in SURROGATE_KEY_DIMENSIONS.items()
        if source == model
    }


def _compute_order_changes(arrivals: Warehouse) -> Changes:
    """Deduplicate new records against each order's earliest staged or quarantined record."""
    staged, quarantined = map(
        arrivals.store.read, ("stg_orders", "stg_orders_quarantine")
    )
    incoming = arrivals.records("orders")
    record_key = ["client_id", *RECORD_ARRIVAL_ORDER]
    earliest = staged.union(
        quarantined.where("NOT is_duplicate").select(staged.columns)
    )
    existing = semi_join(earliest, incoming, ORDER_KEY).withColumn("is_held", lit(True))
    flagged_orders = staging.judged_orders(
        incoming.unionByName(existing, allowMissingColumns=True)
    )
    changed = materialize(flagged_orders.where("is_held IS NULL OR is_duplicate"))

    def build_upsert(target: DataFrame, condition: str) -> Upsert:
        upsert_rows = changed.where(condition).select(target.columns)
        return Upsert(upsert_rows, record_key, removed=changed.where("is_held"))

    return {
        "stg_orders": build_upsert(staged, "NOT is_rejected"),
        "stg_orders_quarantine": build_upsert(quarantined, "is_rejected"),
    }


def _first_lines(warehouse: Warehouse, contents: DataFrame) -> Changes:
    existing = warehouse.store.read("stg_transactions")
    keys = staging.LINE_DEDUP_COLUMNS
    lines = contents.where("reason IS NULL").select(existing.columns)
    return {
        "stg_transactions": Upsert(
            _get_rows_to_upsert(lines, existing, keys, LINE_ARRIVAL_ORDER), keys
        )
    }


def _build_dimension_upsert(
    warehouse: Warehouse, dimension: str, new_records: DataFrame
) -> Upsert:
    """Build the upsert for newly staged records, leaving members added by a repair unchanged."""
    source, key = SURROGATE_KEY_DIMENSIONS[dimension]
    join_keys = ["client_key", _NATURAL_KEYS[source]]
    is_known_member = col(key) != UNKNOWN_KEY
    members = warehouse.store.read(dimension).where(is_known_member)
    incoming = (
        MODELS[dimension]
        .derive(warehouse.using({source: new_records}))
        .where(is_known_member)
    )
    existing_keys = semi_join(members, incoming, join_keys).select(
        *join_keys, col(key).alias("known_key")
    )
    joined = materialize(lookup(incoming, existing_keys, join_keys, nulls_match=True))

    max_key = members.agg(F.max(key)).first()[0] or 0
    inserts = with_row_number(
        joined.where("known_key IS NULL"), [key], key, start=max_key + 1
    )
    staged = warehouse.store.read(source).select("*", warehouse.clients.key())
    matched = joined.where("known_key IS NOT NULL").withColumn(key, col("known_key"))
    updates = semi_join(matched, semi_join(staged, matched, join_keys), join_keys)
    upsert_rows = warehouse.stamped(inserts.union(updates).drop("known_key"))
    return Upsert(upsert_rows, [key], removed=updates)


def _compute_fact_changes(warehouse: Warehouse, changes: Changes) -> Changes:
    """Recompute the facts for affected transactions and return upserts for the changed rows."""
    read = warehouse.store.read
    clients = warehouse.clients
    affected_keys = materialize(_find_affected_transactions(warehouse, changes))
    all_lines = read("stg_transactions").select("*", clients.key())
    lines = materialize(
        prefiltered_semi_join(all_lines, affected_keys, _TRANSACTION_KEY).drop(
            "client_key"
        )
    )
    lookup_names = ("stg_orders", *SURROGATE_KEY_DIMENSIONS)
    pruned_lookups = facts.prune_lookup_tables(lines, *map(read, lookup_names), clients)
    scoped_warehouse = warehouse.using(
        {"stg_transactions": lines, **dict(zip(lookup_names, pruned_lookups))}
    )

    def diff_fact(fact: str) -> Upsert:
        recomputed = materialize(MODELS[fact].derive(scoped_warehouse))
        existing = materialize(
            prefiltered_semi_join(read(fact), affected_keys, _TRANSACTION_KEY)
        )
        return Upsert.between(existing, recomputed, facts.FACT_PRIMARY_KEYS[fact])

    return dict(
        zip(
            facts.FACT_PRIMARY_KEYS, run_in_parallel(diff_fact, facts.FACT_PRIMARY_KEYS)
        )
    )


def _find_affected_transactions(warehouse: Warehouse, changes: Changes) -> DataFrame:
    """Find transactions with a new line, or whose customer, product or order was added or removed."""
    line_fact = warehouse.store.read("fact_orders")
    client_key = warehouse.clients.key()
    unmatched = warehouse.store.read("fact_orders", UNMATCHED_PARTITION_FILTER)
    change_sources = [
        (
            unmatched.where("unmatched_customer"),
            changes["stg_customer"].rows,
            "customer_id",
        ),
        (unmatched.where("unmatched_product"), changes["stg_products"].rows, "sku"),
        (unmatched.where("unmatched_date"), changes["stg_orders"].rows, "order_id"),
        (line_fact, changes["stg_orders"].removed, "order_id"),
    ]
    affected_lines = [changes["stg_transactions"].rows.select("*", client_key)] + [
        semi_join(lines, records.select(client_key, key), ["client_key", key])
        for lines, records, key in change_sources
    ]
    return union_by_name(
        lines.select(*_TRANSACTION_KEY) for lines in affected_lines
    ).distinct()
