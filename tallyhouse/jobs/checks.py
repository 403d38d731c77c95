"""Jobs that run a data quality check on a raw table and return its result rows."""

from collections.abc import Mapping
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.parsing import PRICE_TYPE, read_decimal
from tallyhouse.operators.reshape import unpivot
from tallyhouse.operators.union import union_relations
from tallyhouse.quality import group_checks, row_checks, sequence_checks, table_checks
from tallyhouse.quality.suite import parse_tests, run_tests
from tallyhouse.sources.feeds import RECORD_ARRIVAL_ORDER
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

# Business rules for billing periods: rule name -> (required condition, row filter).
BILLING_RULES = {
    "billed_adds_up": ("billed = fee - discount + tax", "true"),
    "ends_after_start": ("valid_to > valid_from", "plan_name != 'Trial'"),
}


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing periods with an out-of-range seat count, fee or auto-renewal discount."""
    periods = read_table(spark, data_dir, "subscription_periods")
    results = {
        "seats": row_checks.accepted_range(periods, "seats", 1, 100),
        "fee": row_checks.accepted_range(periods, "fee", min_value=0, inclusive=False),
        "discount": row_checks.accepted_range(
            periods.where("auto_renew"), "discount", 0, "fee"
        ),
    }
    failures = {
        column: result.rows.select(
            "subscription_id",
            "valid_from",
            col(column).cast(PRICE_TYPE).alias("checked_value"),
        )
        for column, result in results.items()
    }
    return union_relations(failures, source_column="rule_name")


def check_expression_is_true(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, tuple[str, str]] = BILLING_RULES,
) -> DataFrame:
    """Return billing periods for which a business rule evaluates to false."""
    periods = read_table(spark, data_dir, "subscription_periods")
    failures = {
        name: row_checks.expression_is_true(periods.where(row_filter), rule).rows
        for name, (rule, row_filter) in rules.items()
    }
    excluded_columns = ["client_id", "customer_id", "seats", "auto_renew"]
    return union_relations(
        failures, exclude=excluded_columns, source_column="rule_name"
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string fields of web visits that are empty or all spaces."""
    visits = read_table(spark, data_dir, "web_visits").select(
        "visit_id", "customer_id", "event_name", "page_url", "referrer_url"
    )
    unpivoted = unpivot(visits, keep=["visit_id"], field_name="column_name")
    failures = row_checks.not_empty_string(unpivoted, "value").rows
    return failures.select(
        "visit_id", "column_name", (col("value") == "").alias("fails_untrimmed")
    )


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disallowed loyalty tiers found in client A's customers."""
    customers = read_table(spark, data_dir, "client_a_customers")
    disallowed_tiers = ["TEST", "DIAMOND", "VIP", "gold"]
    return group_checks.not_accepted_values(
        customers, "loyalty_tier", disallowed_tiers
    ).rows


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors whose latitude is null in every visit."""
    visits = read_table(spark, data_dir, "web_visits")
    return group_checks.at_least_one(
        visits, "latitude", ["client_id", "customer_id"]
    ).rows


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client A's customers whose orders all have the same channel."""
    orders = read_table(spark, data_dir, "client_a_orders")
    return group_checks.not_constant(orders, "channel", ["customer_id"]).rows


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client A's customer files whose proportion of non-null tiers is out of range."""
    customers = read_table(spark, data_dir, "client_a_customers")
    return group_checks.not_null_proportion(
        customers, "loyalty_tier", at_least=0.85, at_most=0.98, group_by=["source_file"]
    ).rows


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (order, customer, date) combinations in client A's orders."""
    orders = read_table(spark, data_dir, "client_a_orders")
    return group_checks.unique_combination(
        orders, ["order_id", "customer_id", "order_date"]
    ).rows


def check_recency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 1, 4, 12),
    days: int = 14,
) -> DataFrame:
    """Return visitors whose latest visit was more than ``days`` days before ``as_of``."""
    visits = read_table(spark, data_dir, "web_visits")
    visitor_key = ["client_id", "customer_id"]
    return group_checks.recency(
        visits, "visited_at", "day", days, as_of, group_by=visitor_key
    ).rows


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled payments that reference a missing or cancelled order."""
    orders, payments = _read_orders_and_payments(spark, data_dir)
    conditions = "status = 'SETTLED'", "order_status != 'CANCELLED'"
    orphans = table_checks.relationships_where(
        payments, "order_id", orders, "order_id", *conditions
    )
    return orphans.rows.select("source_file", "row_seq", "payment_id", "order_id")


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ids whose row counts differ between orders (a) and payments (b)."""
    orders, payments = _read_orders_and_payments(spark, data_dir)
    return table_checks.cardinality_equality(
        orders, "order_id", payments, "order_id"
    ).rows


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of orders (a) and payments (b) by load date."""
    orders, payments = (
        df.withColumn("load_date", col("loaded_at").cast("date"))
        for df in _read_orders_and_payments(spark, data_dir)
    )
    return table_checks.equal_rowcount(orders, payments, ["load_date"]).rows


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order has fewer failed than settled payment records."""
    payments = read_table(spark, data_dir, "client_c_payments").dropna(
        subset=["order_id"]
    )
    failed = payments.where("status = 'FAILED'")
    settled = payments.where("status = 'SETTLED'")
    return table_checks.fewer_rows_than(failed, settled, ["order_id"]).rows


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff client A (a) and C (b) products, ignoring SKUs and rounding prices to one decimal."""
    price = read_decimal("unit_price", PRICE_TYPE)
    product_tables = [
        read_table(spark, data_dir, table).withColumn("unit_price", price)
        for table in ("client_a_products", "client_c_products")
    ]
    return table_checks.equality(
        *product_tables, exclude=["sku", *RECORD_ARRIVAL_ORDER], precision=1
    ).rows


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing periods that are invalid or conflict with the next period, per gap mode."""
    periods = read_table(spark, data_dir, "subscription_periods")
    ranges = sequence_checks.with_next_range_start(
        periods, "valid_from", "valid_to", ["subscription_id"]
    )
    results = {
        gap_mode: sequence_checks.find_invalid_ranges(
            ranges, gap_mode, zero_length_allowed=gap_mode == "allowed"
        )
        for gap_mode in sequence_checks.GAP_RULES
    }
    failures = {gap_mode: result.rows for gap_mode, result in results.items()}
    return union_relations(failures, source_column="gap_mode").withColumnsRenamed(
        {
            "lower_bound": "valid_from",
            "upper_bound": "valid_to",
            "next_lower_bound": "next_valid_from",
        }
    )


def check_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in the collector's visit id sequence."""
    visits = read_table(spark, data_dir, "web_visits")
    return sequence_checks.sequential_values(visits, "visit_id").rows


def check_sequential_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly subscription periods that do not start seven days after the previous one."""
    weekly = read_table(spark, data_dir, "subscription_periods").where(
        "plan_name = 'Weekly Crate'"
    )
    return sequence_checks.sequential_values(
        weekly, "valid_from", interval=7, unit="day", group_by=["subscription_id"]
    ).rows


def check_suite_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tests in ``shop_tests.toml``, store failing rows and return each test's status."""
    tests = parse_tests((files(__package__) / "shop_tests.toml").read_text())
    results = run_tests(
        spark,
        tests,
        lambda table: read_table(spark, data_dir, table),
        TableStore(spark),
    )
    return results.select("test_name", "fail_value", "status")


def _read_orders_and_payments(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("client_c_orders", "client_c_payments")
    ]
