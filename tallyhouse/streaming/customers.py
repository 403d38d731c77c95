"""Maintain the customer history from streams of customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tallyhouse.models.history import CUSTOMER_VERSIONING, filter_customers_with_id
from tallyhouse.operators.merging import semi_join
from tallyhouse.plans.catalog import partition_by_load_period
from tallyhouse.runtime import materialize
from tallyhouse.sources.store import Layout, Upsert
from tallyhouse.streaming.base import SEEN_IN, KeyedJob


class CustomerHistory(KeyedJob):
    """Recomputes SCD Type 2 versions for only the customers in each micro-batch.

    The stored versions are not sufficient: a late record can split a version, and only the
    underlying observations show where the old values resume. Each customer's record per load is
    therefore appended to a second table. Reads of both tables are pruned to the load periods of the
    batch's previously seen customers.
    """

    name = "dim_customer_history_live"
    observations = "customer_observations"

    def first_layout(self) -> Layout:
        return partition_by_load_period(self.warehouse, "valid_from")

    def stream(self) -> DataFrame:
        records_df = _with_partition_column(
            filter_customers_with_id(self.records("customers"))
        )
        existing_customers_df = self.per_key(
            records_df, CUSTOMER_VERSIONING.keys
        ).where(isnotnull(SEEN_IN))
        return records_df.unionByName(existing_customers_df, allowMissingColumns=True)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        store, keys, batch_df = (
            self.warehouse.store,
            CUSTOMER_VERSIONING.keys,
            materialize(batch_df),
        )
        observations_df = _with_partition_column(
            CUSTOMER_VERSIONING.observations(batch_df.where(isnull(SEEN_IN)))
        )
        upsert = Upsert(CUSTOMER_VERSIONING.versions(observations_df), keys)
        if self.name in store:
            periods = self.periods_seen(batch_df)
            prior_observations_df, old_versions_df = (
                semi_join(store.read(table, periods), batch_df, keys)
                for table in (self.observations, self.name)
            )
            new_versions_df = materialize(
                CUSTOMER_VERSIONING.versions(
                    observations_df.union(prior_observations_df)
                )
            )
            upsert = Upsert.between(
                materialize(old_versions_df),
                new_versions_df,
                [*keys, "valid_from"],
                periods,
            )
        store.commit(
            append={self.observations: observations_df},
            upsert={self.name: upsert},
            layouts=dict.fromkeys([self.observations, self.name], self.layout),
            batch_id=batch_id,
        )


def _with_partition_column(df: DataFrame) -> DataFrame:
    """Add ``valid_from`` so records are partitioned like the versions they may start."""
    return df.withColumn("valid_from", col(CUSTOMER_VERSIONING.time))
