"""Reports on active customers and client activity by time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)

from tallyhouse.functions.arithmetic import safe_divide
from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import time_key
from tallyhouse.models.dimensions import coalesce_unknown_key
from tallyhouse.models.staging import order_rejection_rules
from tallyhouse.quality.profiling import SKETCH_BITS


def daily_sketches(order_records: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch of customers per client and order date.

    Distinct counts are not additive, but sketches can be merged. Storing one per client and day
    allows rollups to any longer period without rescanning the orders.
    """
    valid_orders = order_records.where(~any_of(order_rejection_rules().values()))
    return valid_orders.groupBy("client_id", "order_date").agg(
        count("*").alias("record_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_sketches` into one row per client, ``grain`` and ``period_start``."""
    day = col("order_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("client_id", "grain", "period_start")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def intraday_volume(batches: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return batch counts, transaction counts and transaction share per client and hour of day.

    Batches without a creation time map to the unknown member, whose hour is null.
    """
    batch_time_key = coalesce_unknown_key(time_key("batch_time")).alias("time_key")
    per_second = batches.groupBy("client_id", batch_time_key).agg(
        count("*").alias("batch_count"),
        F.sum("transaction_count").alias("transaction_count"),
    )
    per_hour = (
        per_second.join(time_dim, "time_key")
        .groupBy("client_id", "hour", "day_part")
        .agg(
            *(F.sum(name).alias(name) for name in ("batch_count", "transaction_count"))
        )
    )
    client_total = F.sum("transaction_count").over(Window.partitionBy("client_id"))
    return per_hour.withColumn(
        "transaction_share", safe_divide("transaction_count", client_total)
    )
