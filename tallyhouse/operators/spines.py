"""Number series, date spines and aggregations that fill gaps with 0."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    month,
    sequence,
    stack,
    when,
    year,
)

from tallyhouse.functions import dates
from tallyhouse.functions.arithmetic import or_zero, width_bucket
from tallyhouse.functions.columns import ColumnOrName, as_column


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound`` inclusive as ``generated_number``."""
    if upper_bound < 1:
        raise ValueError("A series needs an upper bound of at least 1.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


@dataclass(frozen=True)
class Spine:
    """A date spine with one period per ``unit`` boundary crossed from ``start`` to ``end``.

    ``end`` is exclusive. Periods are dates if ``start`` is a date and the unit is a day or
    longer, and ``timestamp_ntz`` values otherwise.
    """

    unit: str
    start: date
    end: date

    def __post_init__(self):
        dates.validate_time_unit(self.unit)
        if self.length < 1:
            raise ValueError(
                f"No {self.unit} lies between {self.start} and {self.end}."
            )

    @property
    def length(self) -> int:
        return self._units_before(self.end) - self._units_before(self.start)

    @property
    def column(self) -> str:
        return f"date_{self.unit}"

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return one row per period, with the period start in ``date_<unit>``."""
        return spark.range(self.length).select(
            self._start_of(col("id")).alias(self.column)
        )

    def period_of(self, ts: ColumnOrName) -> Column:
        """Return the start of the period containing ``ts``, or null if it is outside the spine."""
        ts = as_column(ts).cast("timestamp_ntz")
        origin = dates.timestamp_ntz_literal(self.start)
        if self.unit in dates.SECONDS_PER_UNIT:
            index = floor(
                (ts - origin).cast("bigint") / dates.SECONDS_PER_UNIT[self.unit]
            )
        else:
            months = (year(ts) - self.start.year) * 12 + month(ts) - self.start.month
            index = floor(months / dates.MONTHS_PER_UNIT[self.unit])
            index -= (dates.add_units(origin, index, self.unit) > ts).cast("int")
        return when((ts >= origin) & (index < self.length), self._start_of(index))

    def _start_of(self, index: Column) -> Column:
        period_start = dates.add_units(
            dates.timestamp_ntz_literal(self.start), index, self.unit
        )
        has_time = isinstance(self.start, datetime) or self.unit in (
            "second",
            "minute",
            "hour",
        )
        return period_start if has_time else period_start.cast("date")

    def _units_before(self, ts: date) -> int:
        """Count the whole units elapsed since 0001-01-01, which was a Monday."""
        if self.unit in dates.MONTHS_PER_UNIT:
            return (ts.year * 12 + ts.month - 13) // dates.MONTHS_PER_UNIT[self.unit]
        elapsed = datetime.fromisoformat(ts.isoformat()) - datetime.min
        return elapsed // timedelta(seconds=dates.SECONDS_PER_UNIT[self.unit])


def fill_spine(
    df: DataFrame,
    time_column: ColumnOrName,
    spine: Spine,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate rows by spine period, filling empty periods with 0."""
    bucketed_df = df.withColumn(spine.column, spine.period_of(time_column)).dropna(
        subset=[spine.column]
    )
    return _aggregate_and_zero_fill(
        spine.periods(df.sparkSession), spine.column, bucketed_df, measures
    )


def build_histogram(
    df: DataFrame,
    value_column: str,
    low: Decimal | float,
    high: Decimal | float,
    buckets: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate rows into equal-width buckets, plus underflow and overflow buckets."""
    if buckets < 1 or high <= low:
        raise ValueError(
            "A histogram needs at least one bucket and a range that is not empty."
        )
    index = col("generated_number") - 1
    edges = generate_series(df.sparkSession, buckets + 2).select(
        index.cast("int").alias("bucket_number"),
        when(index > 0, (index - 1) * (high - low) / buckets + low).alias(
            "lower_bound"
        ),
        when(index <= buckets, index * (high - low) / buckets + low).alias(
            "upper_bound"
        ),
    )
    bucketed_df = df.withColumn(
        "bucket_number", width_bucket(value_column, low, high, buckets)
    )
    return _aggregate_and_zero_fill(edges, "bucket_number", bucketed_df, measures)


def count_active_per_day(
    intervals: DataFrame,
    key: str,
    valid_from: str,
    valid_to: str,
    start: date,
    end: date,
    name: str,
) -> DataFrame:
    """Count the distinct keys active on each day from ``start`` to ``end`` (exclusive).

    ``valid_to`` is exclusive, and null means open-ended. Intervals are clipped to the date range
    and reduced to the longest per key and start date, so the window that trims overlaps sees at
    most one row per key and day. The trimmed intervals are aggregated to one net change per day
    before being expanded across dates.
    """
    clipped_df = (
        intervals.dropna(subset=[key, valid_from])
        .groupBy(key, greatest(valid_from, lit(start)).alias("_from"))
        .agg(F.max(least(valid_to, lit(end))).alias("_to"))
        .where(col("_from") < col("_to"))
    )
    preceding = (
        Window.partitionBy(key)
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = stack(lit(2), "_first", lit(1), "_to", lit(-1))
    net_changes = (
        clipped_df.select(
            greatest("_from", F.max("_to").over(preceding)).alias("_first"), "_to"
        )
        .where(col("_first") < col("_to"))
        .select(deltas.alias("_since", "_change"))
        .groupBy("_since")
        .agg(F.sum("_change").alias("_change"))
    )
    exploded_df = net_changes.withColumn("_day", explode(sequence("_since", lit(end))))
    return fill_spine(
        exploded_df, "_day", Spine("day", start, end), {name: F.sum("_change")}
    )


def _aggregate_and_zero_fill(
    spine_df: DataFrame, key: str, df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    totals = df.groupBy(key).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return spine_df.join(totals, key, "left").withColumns(
        {name: or_zero(name) for name in measures}
    )
