"""Dimension tables of the star schema.

Surrogate keys are assigned consecutively in natural key order, so the same input always gives
the same keys. Unmatched fact rows reference an unknown member with key -1.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, concat, lit, when

from tallyhouse.functions import dates
from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import ascii_upper, is_blank, map_values
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.spines import Spine
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.feeds import RECORD_ARRIVAL_ORDER, Clients

UNKNOWN_KEY = -1
UNKNOWN_LABEL = "Unknown"

# The canonical loyalty tiers, and the key of each payment method.
LOYALTY_TIERS = ("PLATINUM", "GOLD", "SILVER", "BRONZE")
PAYMENT_TYPE_KEYS = {"BankTransfer": 1, "CreditCard": 2, "PayPal": 3, UNKNOWN_LABEL: 4}

# Whether an order or payment with this status can no longer change.
STATUS_IS_TERMINAL = {
    "PENDING": False,
    "COMPLETED": True,
    "SETTLED": True,
    "FAILED": True,
    "REFUNDED": True,
    "CANCELLED": True,
}

# Labels for the six-hour periods of a day, starting at midnight.
DAY_PARTS = ("Night", "Morning", "Afternoon", "Evening")

# Unknown member rows. Each also defines its dimension's columns and their order.
UNKNOWN_CUSTOMER = {
    "customer_key": UNKNOWN_KEY,
    "customer_id": "UNKNOWN",
    "client_key": 1,
    "first_name": "Unknown",
    "last_name": "Customer",
    "full_name": "Unknown Customer",
    "email": "unknown@unknown.com",
    "loyalty_tier": "UNKNOWN",
    "signup_source": "UNMATCHED",
    "is_active": False,
    "is_email_valid": False,
}
UNKNOWN_PRODUCT = {
    "product_key": UNKNOWN_KEY,
    "sku": "UNKNOWN",
    "client_key": 1,
    "product_name": "Unknown Product",
    "category": "UNMATCHED",
    "unit_price": 0,
    "currency": "USD",
    "is_active": False,
    "is_price_valid": False,
}
UNKNOWN_ORDER = {
    "order_key": UNKNOWN_KEY,
    "order_id": "UNKNOWN",
    "client_key": 1,
    "order_status_key": UNKNOWN_KEY,
    "channel_key": UNKNOWN_KEY,
}
UNKNOWN_PAYMENT_STATUS = {
    "payment_status_key": UNKNOWN_KEY,
    "payment_status": UNKNOWN_LABEL,
    "is_terminal": None,
}


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that the warehouse reports on."""

    first_day: date = date(2025, 11, 1)
    last_day: date = date(2025, 12, 31)

    @classmethod
    def of(cls, date_dimension: DataFrame) -> Self:
        """Create a calendar spanning the given date dimension."""
        return cls(*date_dimension.agg(F.min("full_date"), F.max("full_date")).first())

    def key(self, day: ColumnOrName) -> Column:
        """Compute a day's ``date_key`` without a join; null if it is outside the calendar."""
        return when(
            as_column(day).between(self.first_day, self.last_day), dates.date_key(day)
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        days = Spine("day", self.first_day, self.last_day + timedelta(days=1)).periods(
            spark
        )
        members = (
            days.toDF("full_date")
            .select(dates.date_key("full_date").alias("date_key"), "full_date")
            .withColumns(dates.calendar_attributes("full_date"))
        )
        labels = {
            "date_key": UNKNOWN_KEY,
            "month_name": UNKNOWN_LABEL,
            "day_name": UNKNOWN_LABEL,
        }
        return with_unknown_member(members, dict.fromkeys(members.columns) | labels)


def coalesce_unknown_key(key: ColumnOrName) -> Column:
    return coalesce(key, lit(UNKNOWN_KEY))


def with_unknown_member(members: DataFrame, unknown: Mapping[str, object]) -> DataFrame:
    """Select the columns named in ``unknown`` and append its values as the unknown member row."""
    members = members.select(*unknown)
    return members.union(
        create_literal_df(members.sparkSession, [unknown.values()], members.schema)
    )


def build_client_dimension(spark: SparkSession, clients: Clients) -> DataFrame:
    return create_literal_df(
        spark,
        [(c.key, c.id, c.name, c.source_folder, c.is_active) for c in clients],
        "client_key bigint, client_id string, client_name string, source_folder string,"
        " is_active boolean",
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per second of the day, keyed by seconds since midnight."""
    key = col("id").cast("int")
    hour = (key / 3_600).cast("int")
    members = spark.range(dates.SECONDS_PER_UNIT["day"], numPartitions=1).select(
        key.alias("time_key"),
        hour.alias("hour"),
        ((key / 60).cast("int") % 60).alias("minute"),
        (key % 60).alias("second"),
        lit(list(DAY_PARTS))[(hour * len(DAY_PARTS) / 24).cast("int")].alias(
            "day_part"
        ),
    )
    labels = {"time_key": UNKNOWN_KEY, "day_part": UNKNOWN_LABEL}
    return with_unknown_member(members, dict.fromkeys(members.columns) | labels)


def build_payment_type_dimension(spark: SparkSession) -> DataFrame:
    rows = [(key, method) for method, key in PAYMENT_TYPE_KEYS.items()]
    return create_literal_df(
        spark, rows, "payment_type_key bigint, payment_method string"
    )


def payment_type_key(default: int | None = PAYMENT_TYPE_KEYS[UNKNOWN_LABEL]) -> Column:
    """Map ``payment_method`` to its key, using ``default`` for unrecognised methods."""
    key = map_values("payment_method", PAYMENT_TYPE_KEYS)
    return coalesce(key, lit(default)).cast("bigint").alias("payment_type_key")


def full_name() -> Column:
    """Concatenate first and last name; null if either is missing."""
    return concat("first_name", lit(" "), "last_name").alias("full_name")


def select_customer_attributes(customers: DataFrame, clients: Clients) -> DataFrame:
    """Derive the dimension's columns, except the surrogate key, from cleaned customer records."""
    tier = col("loyalty_tier")
    canonical_tier = when(tier.isin(*LOYALTY_TIERS), tier).otherwise("UNKNOWN")
    normalized = customers.withColumn("loyalty_tier", canonical_tier)
    return normalized.select("*", clients.key(), full_name())


def build_customer_dimension(
    staged_customers: DataFrame, clients: Clients
) -> DataFrame:
    members = _assign_surrogate_keys(staged_customers, "customer_id", "customer_key")
    return with_unknown_member(
        select_customer_attributes(members, clients), UNKNOWN_CUSTOMER
    )


def build_product_dimension(staged_products: DataFrame, clients: Clients) -> DataFrame:
    members = _assign_surrogate_keys(staged_products, "sku", "product_key")
    return with_unknown_member(members.select("*", clients.key()), UNKNOWN_PRODUCT)


def build_lookup_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build a dimension of a column's distinct non-blank values, keyed by ``<column>_key``."""
    values = df.where(~is_blank(column)).select(column).distinct()
    return with_row_number(values, [column], f"{column}_key").select(
        f"{column}_key", column
    )


def build_status_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build a status lookup dimension; ``is_terminal`` is null for unrecognised statuses."""
    is_terminal = map_values(column, STATUS_IS_TERMINAL, ignore_case=True)
    return build_lookup_dimension(df, column).withColumn("is_terminal", is_terminal)


def with_payment_status(payments: DataFrame) -> DataFrame:
    """Add ``payment_status``: the client's ``status`` normalised to upper case."""
    return payments.withColumn("payment_status", ascii_upper("status"))


def build_payment_status_dimension(staged_payments: DataFrame) -> DataFrame:
    members = build_status_dimension(
        with_payment_status(staged_payments), "payment_status"
    )
    return with_unknown_member(members, UNKNOWN_PAYMENT_STATUS)


def build_order_dimension(
    staged_orders: DataFrame, statuses: DataFrame, channels: DataFrame, clients: Clients
) -> DataFrame:
    """Build the order dimension, replacing status and channel with their dimension keys."""
    orders = staged_orders.select("client_id", "order_id", "order_status", "channel")
    members = _assign_surrogate_keys(orders, "order_id", "order_key")
    members = lookup(lookup(members, statuses, ["order_status"]), channels, ["channel"])
    keys = {
        name: coalesce_unknown_key(name) for name in ("order_status_key", "channel_key")
    }
    return with_unknown_member(
        members.withColumns(keys).select("*", clients.key()), UNKNOWN_ORDER
    )


def with_customer_key(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up ``customer_key`` by ``client_key`` and ``customer_id``; null if unmatched."""
    return _with_dimension_key(df, customers, "customer_id", "customer_key")


def with_product_key(df: DataFrame, products: DataFrame) -> DataFrame:
    """Look up ``product_key`` by ``client_key`` and ``sku``; null if unmatched."""
    return _with_dimension_key(df, products, "sku", "product_key")


def _with_dimension_key(
    df: DataFrame, dimension: DataFrame, natural_key: str, key: str
) -> DataFrame:
    # Exclude the unknown member, because a client may use 'UNKNOWN' as a real id.
    members = dimension.where(col(key) != UNKNOWN_KEY).select(
        "client_key", natural_key, key
    )
    return lookup(df, members, ["client_key", natural_key])


def _assign_surrogate_keys(staged: DataFrame, natural_key: str, key: str) -> DataFrame:
    members = staged.drop(*RECORD_ARRIVAL_ORDER)
    return with_row_number(members, ["client_id", asc_nulls_last(natural_key)], key)
