"""Test cluster performance properties: skew handling, scan pruning and single-pass parsing."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    input_file_name,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.jobs import checks, reports
from tallyhouse.models import facts
from tallyhouse.operators.dedup import deduplicate, flag_duplicates
from tallyhouse.operators.fuzzy import fuzzy_join
from tallyhouse.operators.joins import lookup, tiled_join
from tallyhouse.operators.ordering import with_row_number, with_previous
from tallyhouse.quality.suite import DataTest, run_tests
from tallyhouse.runtime import repartition_if_small
from tests.support import column, get_final_plan, rows, settings, values

ROW_COUNT = 120_000

# Make Spark plan small tables as if they were too large to broadcast or coalesce.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with one hot key in a third of the rows and null keys in another third."""
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END").alias("key")
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=12).select(
            "id", key, xxhash64("id").alias("load")
        )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    # Hash every column so the optimizer cannot prune the operation under test.
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(xxhash64(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def test_lookup_splits_hot_keys_when_joining_deduplicated_table(skewed):
    lookup_df = deduplicate(skewed, ["key"], ["id"]).select(
        "key", col("id").alias("member")
    )
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup(skewed, lookup_df, ["key"])) < 0.1


def test_flag_duplicates_splits_hot_keys(skewed):
    assert max_partition_fraction(flag_duplicates(skewed, ["key"], ["id"])) < 0.15


def test_lag_splits_hot_keys_across_partitions(skewed):
    assert (
        max_partition_fraction(with_previous(skewed, ["key"], ["id"], {"before": "id"}))
        < 0.15
    )


def test_row_numbering_distributes_ties_across_partitions(skewed):
    numbered = with_row_number(skewed.select("key"), ["key"], "position")
    sizes = [size for _, size in numbered.groupBy(input_file_name()).count().collect()]
    assert max(sizes) < 0.15 * ROW_COUNT


def test_tiled_join_splits_key_skewed_on_both_sides(skewed):
    left = skewed.where("id < 1500").select("key", "id")
    assert (
        max_partition_fraction(tiled_join(left, left.toDF("key", "other"), ["key"], 50))
        < 0.2
    )


def test_fuzzy_join_tiles_block_skewed_on_one_side(spark):
    similar_names = spark.range(2_500).select(
        format_string("one brand name %04d", "id")
    )
    pairs = fuzzy_join(
        similar_names, column("name string", "one brand name 0007"), max_edits=1
    )
    assert "_left_slice" in get_final_plan(pairs)
    assert pairs.count() == 1 + 2 + 3 * 9


def test_repartition_if_small_shuffles_only_unbalanced_input(spark):
    balanced_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in get_final_plan(repartition_if_small(balanced_df, "id"))
    assert "Exchange" in get_final_plan(
        repartition_if_small(balanced_df.where("id < 20"), "id")
    )


def test_line_fact_resolves_three_keys_with_two_joins_for_stored_input(spark, sample):
    inputs = sample.tables(
        "stg_transactions", "dated_orders", "dim_customer", "dim_product"
    )
    with settings(spark, LARGE_SCALE_CONF):
        fact = facts.build_line_fact(*inputs, sample.clients, is_stored=True)
        assert get_final_plan(fact).count("SortMergeJoin") == 2
    assert rows(fact) == rows(facts.build_line_fact(*inputs, sample.clients))


def test_row_checks_on_same_table_share_one_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    numbers = spark.range(10).mapInArrow(count_scanned_rows, "id long")
    tests = [
        DataTest("numbers", "accepted_range", "id", {"max_value": n}) for n in (3, 7, 9)
    ]
    assert values(run_tests(spark, tests, lambda _: numbers), "fail_value") == [0, 2, 6]
    assert rows_scanned.value == 10


def test_distance_join_does_not_rescan_visits(spark, data_dir):
    assert "web_visits" not in get_final_plan(
        reports.visits_within_distance(spark, data_dir)
    )


def test_deduplicate_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_final_plan(deduplicate(skewed, ["key"], ["id"]))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_check_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_final_plan(checks.check_not_accepted_values(spark, data_dir))
    assert "PushedFilters: [In(loyalty_tier" in plan
    assert "ReadSchema: struct<loyalty_tier:string>" in plan


def test_report_parses_each_document_once_in_jvm(spark, data_dir):
    plan = get_final_plan(reports.top_customers_by_spend(spark, data_dir))
    steps = plan.splitlines()
    assert [
        sum(parser in step for step in steps) for parser in ("from_xml", "parseJson")
    ] == [1, 1]
    assert not re.search("Python|Cartesian|NestedLoop", plan)
