"""Ingest CSV files as they arrive."""

from pyspark.sql import DataFrame

from tallyhouse.sources.deliveries import (
    CSV_DELIVERIES_TABLE,
    CSV_DELIVERIES_SCHEMA,
    TableDelivery,
)
from tallyhouse.sources.landing import compute_landing_totals
from tallyhouse.streaming.base import StreamJob


class CsvLanding(StreamJob):
    """Ingests each file exactly once, using the load history to skip replays and redeliveries."""

    name = "csv_landing"

    def stream(self) -> DataFrame:
        return self.read(CSV_DELIVERIES_TABLE, CSV_DELIVERIES_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.land(
            TableDelivery.of_csv(batch_df), self.warehouse.clients.csv_feeds()
        )

    def result(self) -> DataFrame:
        return compute_landing_totals(
            self.warehouse.store, self.warehouse.clients.csv_feeds()
        )
