"""Streaming jobs that stage order records and monitor the health of their feeds."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.columns import any_of
from tallyhouse.models import staging
from tallyhouse.models.facts import ORDER_KEY
from tallyhouse.runtime import materialize
from tallyhouse.sources.feeds import RECORD_ARRIVAL_ORDER
from tallyhouse.streaming.base import SEEN_IN, KeyedJob, StreamJob

ALERT_THRESHOLD_PERCENT = 7
HEALTH_STATE_PARTITIONS = 2


class StagedOrders(KeyedJob):
    """Keeps each order's earliest record, even if it arrives in a late batch.

    An invalid earliest record is stored too, because it must still suppress later valid duplicates.
    """

    name = "first_order_records"

    def stream(self) -> DataFrame:
        return self.new_firsts(self.records("orders"), ORDER_KEY, RECORD_ARRIVAL_ORDER)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = materialize(batch_df)
        self.warehouse.store.commit(
            upsert={
                self.name: self.displacing(
                    earliest_df.drop(SEEN_IN), earliest_df, ORDER_KEY
                )
            },
            layouts={self.name: self.layout},
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return staging.drop_source_position(
            staging.filter_valid_orders(super().result())
        )


class OrderFeedHealth(StreamJob):
    """Counts invalid order records per client and load date, and alerts on a high error rate.

    The running counts are kept in Spark's state store. With one row per client and date they need
    no watermark, so late records are always counted.
    """

    name = "order_feed_health"
    output_mode = "complete"

    @cached_property
    def session(self) -> SparkSession:
        """Use few shuffle partitions: each writes a state file per batch, and the state is tiny."""
        session = self.warehouse.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", HEALTH_STATE_PARTITIONS)
        return session

    def stream(self) -> DataFrame:
        rejection_rules = staging.order_rejection_rules()
        load_date = col("loaded_at").cast("date").alias("load_date")
        is_alert = (
            col("faulty_records") * 100 > col("record_count") * ALERT_THRESHOLD_PERCENT
        )
        return (
            self.records("orders")
            .groupBy("client_id", load_date)
            .agg(
                count("*").alias("record_count"),
                count_if(rejection_rules["has_missing_date"]).alias("missing_dates"),
                count_if(rejection_rules["has_missing_customer"]).alias(
                    "missing_customers"
                ),
                count_if(any_of(rejection_rules.values())).alias("faulty_records"),
            )
            .withColumn("is_alert", is_alert)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.store.commit(replace={self.name: batch_df})
