"""Build type 2 slowly changing dimensions (SCD2) with validity intervals from repeated loads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from tallyhouse.operators.dedup import get_latest_per_key


@dataclass(frozen=True)
class VersioningSpec:
    """The business keys, tracked columns and record ordering of an SCD2 dimension.

    ``time`` names the load timestamp shared by all records in a load, and ``tie_break`` orders
    the records within one load.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    time: str
    tie_break: Sequence[str]

    def observations(self, records: DataFrame) -> DataFrame:
        """Return the latest record per key and load. This operation is idempotent."""
        projected_df = records.select(
            *self.keys, self.time, *self.tie_break, *self.tracked
        )
        return get_latest_per_key(projected_df, [*self.keys, self.time], self.tie_break)

    def versions(self, records: DataFrame) -> DataFrame:
        """Collapse each key's consecutive loads with unchanged tracked values into one version.

        ``valid_to`` is exclusive and null on the current version. Records are deduplicated before
        any window is applied, so even a hot key has at most one row per load.
        """
        window = Window.partitionBy(*self.keys).orderBy(self.time)
        tracked_values = struct(*self.tracked)
        changes = (
            self.observations(records)
            .withColumn(
                "_unchanged",
                tracked_values.eqNullSafe(lag(tracked_values).over(window)),
            )
            .where(~col("_unchanged"))
        )
        return changes.select(
            *self.keys,
            row_number().over(window).alias("version_number"),
            *self.tracked,
            col(self.time).alias("valid_from"),
            lead(self.time).over(window).alias("valid_to"),
        ).withColumn("is_current", col("valid_to").isNull())


def get_end_of_day_versions(versions: DataFrame, date_column: str) -> DataFrame:
    """Return versions valid at the end of a day, with the first such date in ``date_column``."""
    start_date = col("valid_from").cast("date")
    is_valid_at_day_end = col("is_current") | (
        col("valid_to").cast("date") > start_date
    )
    return versions.where(is_valid_at_day_end).withColumn(date_column, start_date)
