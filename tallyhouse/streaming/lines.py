"""Maintain the order line fact table from streams of transaction documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, isnotnull, isnull, xxhash64

from tallyhouse.models import facts, staging
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import new_firsts, semi_join
from tallyhouse.plans.catalog import LOAD_PERIOD
from tallyhouse.runtime import materialize
from tallyhouse.sources.feeds import LINE_ARRIVAL_ORDER
from tallyhouse.sources.store import Upsert
from tallyhouse.streaming.base import StreamJob

# The models that must be published before the stream starts.
UPSTREAM_TABLES = ("stg_orders", "dim_customer", "dim_product")

# The staging deduplication key, expressed in the fact table's columns.
LINE_DEDUP_KEYS = (
    "client_key",
    "transaction_id",
    "customer_id",
    "order_id",
    "sku",
    "quantity",
    "signed_unit_price",
)


class LineFact(StreamJob):
    """Deduplicates lines across all batches and looks up their keys in the stored dimensions.

    Each batch reads the latest published dimensions. A duplicate that arrived earlier than the
    stored line replaces it, so the result matches a full build.

    Duplicates are looked up in the stored fact table. They may arrive at any time, so a state store
    would have to keep every line ever seen and reload them all on each restart.
    """

    name = "fact_orders_live"
    quarantine = "unreadable_documents_live"

    def stream(self) -> DataFrame:
        feeds = self.warehouse.clients.feeds("transactions")
        return staging.with_rejection_reason(
            staging.document_contents(feeds, self.read_raw)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self.warehouse.store
        clients = self.warehouse.clients
        deduped_df = materialize(
            deduplicate(batch_df, staging.content_dedup_key(), LINE_ARRIVAL_ORDER)
        )
        upsert = self._first_lines(
            staging.with_positive_quantity(deduped_df.where(isnull("reason")))
        )
        upstream_dfs = map(store.read, UPSTREAM_TABLES)
        orders_df, customers_df, products_df = facts.prune_lookup_tables(
            upsert.rows, *upstream_dfs, clients
        )
        orders_df = facts.build_order_context(orders_df, self.warehouse.calendar)
        fact_df = facts.build_line_fact(
            upsert.rows, orders_df, customers_df, products_df, clients
        )
        store.commit(
            append={
                self.quarantine: self._newly_rejected(
                    deduped_df.where(isnotnull("reason"))
                )
            },
            upsert={self.name: upsert._replace(rows=fact_df)},
            layouts={self.name: self.layout},
            batch_id=batch_id,
        )

    def _first_lines(self, lines_df: DataFrame) -> Upsert:
        """Build an upsert that inserts new lines and replaces stored ones with earlier arrivals."""
        if self.name not in self.warehouse.store:
            return Upsert(lines_df, LINE_DEDUP_KEYS)
        derived_keys = {
            "client_key": self.warehouse.clients.key(),
            "signed_unit_price": lines_df.unit_price,
        }
        lines_df, existing_df = (
            df.withColumn("_hash", xxhash64(*LINE_DEDUP_KEYS))
            for df in (lines_df.withColumns(derived_keys), self.result())
        )
        # Join the full tables on hashes only, then compare the few matches on their exact keys.
        shared_hashes_df = materialize(
            existing_df.select("_hash").intersect(lines_df.select("_hash"))
        )
        batch_matches_df, existing_matches_df = (
            lookup(df, shared_hashes_df, ["_hash"], "left_semi")
            for df in (lines_df, existing_df)
        )
        existing_matches_df = materialize(
            existing_matches_df.select(*LINE_DEDUP_KEYS, *LINE_ARRIVAL_ORDER)
        )
        replacements_df = materialize(
            new_firsts(
                batch_matches_df,
                existing_matches_df,
                LINE_DEDUP_KEYS,
                LINE_ARRIVAL_ORDER,
            )
        )
        periods = existing_matches_df.agg(
            collect_set(expr(self.layout[LOAD_PERIOD]))
        ).first()[0]
        upsert_df = lookup(
            lines_df, shared_hashes_df, ["_hash"], "left_anti"
        ).unionByName(replacements_df)
        return Upsert(
            upsert_df.drop("_hash", *derived_keys),
            LINE_DEDUP_KEYS,
            replacements_df,
            {LOAD_PERIOD: periods},
        )

    def _newly_rejected(self, rejected_df: DataFrame) -> DataFrame:
        """Return the rejected rows that are not yet in the quarantine table."""
        if self.quarantine not in self.warehouse.store:
            return rejected_df
        keys = [*staging.LINE_DEDUP_COLUMNS, *LINE_ARRIVAL_ORDER]
        quarantined_df = semi_join(
            self.warehouse.store.read(self.quarantine).select(keys), rejected_df, keys
        )
        return lookup(rejected_df, quarantined_df, keys, "left_anti", nulls_match=True)
