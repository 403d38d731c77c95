"""Apply late-arriving and corrected records to the marts without a rebuild or key reassignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.text import is_blank
from tallyhouse.models import staging
from tallyhouse.models.dimensions import (
    UNKNOWN_CUSTOMER,
    UNKNOWN_KEY,
    select_customer_attributes,
    coalesce_unknown_key,
    with_customer_key,
)
from tallyhouse.models.facts import (
    FACT_PRIMARY_KEYS,
    find_key_mismatches,
    build_order_context,
)
from tallyhouse.operators.dedup import get_latest_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import semi_join
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.plans.catalog import UNMATCHED_PARTITION_FILTER
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.runtime import run_in_parallel, materialize, scratch_scope
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.feeds import RECORD_ARRIVAL_ORDER
from tallyhouse.sources.landing import read_valid_records
from tallyhouse.sources.store import Upsert

CUSTOMER_CHANGES_TABLE = "dim_customer_changes"
KEY_REPAIR_TABLES = {fact: f"{fact}_repairs" for fact in FACT_PRIMARY_KEYS}

# A customer is logged as updated if any of these attributes changes.
TRACKED_ATTRIBUTES = ("full_name", "email", "loyalty_tier", "is_active")

_OLD_KEYS = {"customer_key": "old_customer_key", "date_key": "old_date_key"}
_KEY_CHANGES = (
    "old_customer_key",
    "customer_key AS new_customer_key",
    "old_date_key",
    "date_key AS new_date_key",
)
# Columns of each fact table's repair log, in addition to the primary key.
_REPAIR_LOG_COLUMNS = {
    "fact_orders": ("transaction_id", *_KEY_CHANGES),
    "fact_transactions": (
        *_KEY_CHANGES,
        "unmatched_customer",
        "unmatched_date",
        "item_count",
        "total_line_amount",
    ),
}


class FactKeyMismatchError(RuntimeError):
    """Raised when a transaction header's dimension keys would differ from those of its lines."""


def read_delivery_records(
    warehouse: Warehouse, delivery: Delivery, *kinds: str
) -> list[DataFrame]:
    """Return a delivery's cleaned records, one DataFrame per requested feed kind."""
    arrivals = warehouse.using(
        read_valid_records(delivery, warehouse.clients.feeds(*kinds))
    )
    return [arrivals.records(kind) for kind in kinds]


@scratch_scope()
def apply_corrections(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert a delivery's customers, then repair fact keys using its customers and orders.

    All changes are published atomically, after validating that header and line keys match.
    """
    customers, orders = read_delivery_records(
        warehouse, delivery, "customers", "orders"
    )
    with warehouse.draft() as (draft, _):
        upsert_customers(draft, customers)
        repairs = repair_keys(draft, orders)
        has_both_facts = all(fact in draft for fact in FACT_PRIMARY_KEYS)
        if (
            has_both_facts
            and not find_key_mismatches(*draft.tables(*FACT_PRIMARY_KEYS)).isEmpty()
        ):
            raise FactKeyMismatchError(
                "The two facts are not of one build; nothing was changed."
            )
    return repairs


def upsert_customers(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the latest cleaned record for each customer into the dimension (SCD Type 1).

    Existing customers keep their surrogate key and have all attributes overwritten, even by nulls.
    New keys continue from the maximum. Returns the ``change_type`` of each customer in ``records``.
    """
    dim_customer = warehouse.store.read("dim_customer")
    latest = get_latest_per_key(
        records.where(~is_blank("customer_id")),
        ["client_id", "customer_id"],
        RECORD_ARRIVAL_ORDER,
    )
    tracked_values = struct(*TRACKED_ATTRIBUTES)
    members = dim_customer.where(col("customer_key") != UNKNOWN_KEY)
    incoming = select_customer_attributes(latest, warehouse.clients)
    join_keys = ["client_key", "customer_id"]
    existing = semi_join(members, incoming, join_keys).withColumn(
        "before", tracked_values
    )
    joined = materialize(
        lookup(
            incoming, existing.select(*join_keys, "customer_key", "before"), join_keys
        )
    )

    is_new = col("before").isNull()
    max_key = members.agg(F.max("customer_key")).first()[0] or 0
    inserts = with_row_number(
        joined.where(is_new),
        ["client_id", "customer_id"],
        "customer_key",
        start=max_key + 1,
    )
    upsert_rows = joined.where(~is_new).unionByName(inserts)
    has_changed = tracked_values != col("before")
    change_type = (
        when(is_new, "inserted").when(has_changed, "updated").otherwise("unchanged")
    )
    change_log = upsert_rows.select("customer_key", change_type.alias("change_type"))
    upsert = Upsert(
        warehouse.stamped(upsert_rows.select(*UNKNOWN_CUSTOMER)), ["customer_key"]
    )
    warehouse.store.commit(
        replace={CUSTOMER_CHANGES_TABLE: change_log}, upsert={"dim_customer": upsert}
    )
    return warehouse.store.read(CUSTOMER_CHANGES_TABLE)


def repair_keys(warehouse: Warehouse, order_records: DataFrame) -> DataFrame:
    """Resolve unknown customer and date keys in the fact tables where a match now exists.

    Customer keys come from the stored dimension, and date keys from each order's earliest valid
    record in the cleaned ``order_records``. Resolved keys never change, and only partitions with a
    repaired row are rewritten. Writes a repair log with the old and new keys for each fact table,
    and returns the log for ``fact_orders``.
    """
    store = warehouse.store
    customers = store.read("dim_customer")
    date_keys = _get_order_date_keys(warehouse, order_records)

    def repair_fact(fact: str) -> tuple[str, DataFrame]:
        return fact, materialize(
            _get_repaired_rows(
                store.read(fact, UNMATCHED_PARTITION_FILTER), customers, date_keys
            )
        )

    repaired = dict(
        run_in_parallel(
            repair_fact, [fact for fact in FACT_PRIMARY_KEYS if fact in store]
        )
    )
    repair_logs = {
        KEY_REPAIR_TABLES[fact]: df.selectExpr(
            *FACT_PRIMARY_KEYS[fact], *_REPAIR_LOG_COLUMNS[fact]
        )
        for fact, df in repaired.items()
    }
    upserts = {
        fact: Upsert(
            df.drop(*_OLD_KEYS.values()),
            FACT_PRIMARY_KEYS[fact],
            within=UNMATCHED_PARTITION_FILTER,
        )
        for fact, df in repaired.items()
    }
    store.commit(replace=repair_logs, upsert=upserts)
    return store.read(KEY_REPAIR_TABLES["fact_orders"])


def _get_repaired_rows(
    fact_df: DataFrame, customers: DataFrame, date_keys: DataFrame
) -> DataFrame:
    """Return the fact rows with newly resolved keys, keeping the old keys in extra columns."""
    unmatched = fact_df.where(
        "unmatched_customer OR unmatched_date"
    ).withColumnsRenamed(_OLD_KEYS)
    joined = lookup(
        with_customer_key(unmatched, customers), date_keys, ["client_key", "order_id"]
    )
    for dimension in ("customer", "date"):
        key, flag = f"{dimension}_key", f"unmatched_{dimension}"
        new_key = when(col(flag), coalesce_unknown_key(key)).otherwise(
            col(_OLD_KEYS[key])
        )
        joined = joined.withColumns({key: new_key, flag: new_key == UNKNOWN_KEY})
    changed = joined.where(
        any_of(col(key) != col(old_key) for key, old_key in _OLD_KEYS.items())
    )
    return changed.select(*fact_df.columns, *_OLD_KEYS.values())


def _get_order_date_keys(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    dated_orders = build_order_context(
        records.where(~is_blank("customer_id")), warehouse.calendar
    )
    earliest = staging.get_earliest_records(
        dated_orders.dropna(subset=["date_key"]), "order_id"
    )
    return earliest.select(warehouse.clients.key(), "order_id", "date_key")
