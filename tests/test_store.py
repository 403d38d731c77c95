"""Tests for the table store, upserts and scratch directories."""

import re
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from tallyhouse.files import HadoopPath
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.merging import prefiltered_semi_join, new_firsts
from tallyhouse.runtime import (
    run_in_parallel,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tallyhouse.sources.manifests import ManifestEntry, Manifests
from tallyhouse.sources.store import Route, TableStore, Upsert
from tests.support import column, get_final_plan, rows, settings, table, values


def test_table_can_be_overwritten_by_query_on_itself(store):
    snapshot_df = store.overwrite("numbers", column("n int", 1, 2))
    store.overwrite("numbers", snapshot_df.select((col("n") * 10).alias("n")))
    assert values(store.read("numbers"), "n") == [10, 20]
    assert values(snapshot_df, "n") == [1, 2]


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.overwrite("kept", column("n int", 1))
    active_folders = store.folders("kept")
    failing_df = spark.range(1).select(raise_error("lost").cast("int").alias("n"))
    with pytest.raises(SparkRuntimeException):
        store.commit(replace={"kept": column("n int", 2), "new": failing_df})
    assert (store.names(), values(store.read("kept"), "n")) == (["kept"], [1])
    assert len(store.unused_folders()) == 1 and store.unused_folders() != active_folders


def test_commits_are_visible_to_other_readers(spark, store):
    reader = TableStore(spark, store.root)
    assert "numbers" not in reader
    for number in (1, 2):
        store.commit(append={"numbers": column("n int", number)})
    assert values(reader.read("numbers"), "n") == [1, 2]


def test_append_rejects_schema_mismatch(store):
    store.overwrite("numbers", column("n int", 1))
    with pytest.raises(ValueError, match="Cannot add"):
        store.commit(append={"numbers": column("n string", "1")})


def test_partitioned_tables_preserve_schema_and_partitioning(store):
    initial_df = table("shop string, n int", ("007", 1), (None, 2))
    store.commit(replace={"sales": initial_df}, layouts={"sales": {"shop": "shop"}})
    store.commit(append={"sales": initial_df.limit(0)})
    store.commit(append={"sales": table("shop string, n int", ("8", 3))})
    assert rows(store.read("sales")) == [("007", 1), ("8", 3), (None, 2)]
    assert store.folders("sales")[-1].endswith("/shop=8")


def test_split_routes_rows_to_multiple_tables(store):
    routes = {
        "small": Route(col("n") < 2, ["n"]),
        "other": Route(col("n") < 9, ["note", "n"]),
        "large": Route(col("n") > 9, ["n"]),
    }
    result = store.split(
        table("n int, note string", (1, "a"), (2, "b"), (None, "c")), routes
    )
    assert store.names() == [] and result.rows.count() == 3
    store.commit(append=result.parts)
    assert [rows(store.read(name)) for name in routes] == [[(1,)], [("b", 2)], []]

    store.overwrite("small", column("n int", 0))
    assert store.unused_folders() == []


def test_compaction_preserves_rows_and_partitioning(store):
    sales_df = table("shop string, n int", ("a", 1), ("b", 2))
    store.commit(replace={"sales": sales_df}, layouts={"sales": {"shop": "shop"}})
    store.commit(append={"sales": sales_df})
    store.compact("sales")
    assert rows(store.read("sales")) == rows(sales_df.union(sales_df))
    assert len(store.read("sales").inputFiles()) == 2


def test_commit_fails_on_concurrent_write_to_same_table(spark, tmp_path):
    manifests = Manifests(spark, str(tmp_path))
    entry = ManifestEntry("numbers", {}, {})
    manifests.publish([entry], started_at=0)
    manifests.publish([entry._replace(name="other")], started_at=0)
    with pytest.raises(RuntimeError, match="meanwhile"):
        manifests.publish([entry], started_at=0)


def test_upsert_replaces_all_rows_with_matching_keys(store):
    first_batch = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    second_batch = [(1, "e"), (None, "f"), (None, "g")]
    for records in (first_batch, second_batch, second_batch):
        store.commit(
            upsert={"tags": Upsert(table("id int, tag string", *records), ["id"])}
        )
    assert rows(store.read("tags")) == [(1, "e"), (2, "c"), (None, "f"), (None, "g")]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a+b 100%"))
    schema = "id int, shop string"
    df = table(schema, (1, "é/+ %"), (2, "é/+ %"), (11, "x"), (12, None))
    store.commit(
        replace={"sales": df}, layouts={"sales": {"_ten": "id DIV 10", "shop": "shop"}}
    )
    folders_before = set(store.folders("sales"))

    store.commit(upsert={"sales": Upsert(table(schema, (2, "x"), (21, "x")), ["id"])})
    (replaced_folder,) = folders_before - set(store.folders("sales"))
    assert "_ten=0" in replaced_folder and store.unused_folders() == [replaced_folder]
    assert rows(store.read("sales")) == [
        (1, "é/+ %"),
        (2, "x"),
        (11, "x"),
        (12, None),
        (21, "x"),
    ]
    assert "Join" not in get_final_plan(store.read("sales"))
    assert values(store.read("sales", {"_ten": [1, 2]}), "id") == [11, 12, 21]

    store.commit(
        upsert={"sales": Upsert(df.limit(0), ["id"], removed=store.read("sales"))}
    )
    assert rows(store.read("sales")) == []


def test_append_is_idempotent_per_batch_id(store):
    for batch_id in (0, 0, 1):
        store.commit(append={"numbers": column("n int", batch_id)}, batch_id=batch_id)
        store.compact("numbers")
    assert values(store.read("numbers"), "n") == [0, 1]


def test_new_firsts_returns_only_new_keys_or_earlier_records():
    schema = "id int, at int, note string"
    stored_df = table(schema, (1, 5, "a"), (None, 5, "b"), (2, 5, "c"))
    batch_df = table(
        schema, (1, 3, None), (1, 4, "d"), (None, 9, "e"), (2, 5, "c"), (3, 9, "f")
    )
    assert rows(new_firsts(batch_df, stored_df, ["id"], ["at"])) == [
        (1, 3, None),
        (3, 9, "f"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(column("n int", 1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = run_in_parallel(scratch_folder, [spark, spark])
        assert all(HadoopPath(spark, folder).exists() for folder in scoped_folders)
    assert HadoopPath(spark, unscoped_folder).exists()
    assert not any(HadoopPath(spark, folder).exists() for folder in scoped_folders)


def test_bloom_filter_prunes_rows_before_shuffle_without_losing_matches(spark):
    stored_df = spark.range(5_000).selectExpr("id", "nullif(string(id), '7') AS key")
    keys_df = stored_df.where("id % 100 = 7").select("key")
    candidates, pruned = split_by_bloom_filter(stored_df, keys_df, ["key"])
    assert candidates.count() < 60 and values(candidates.union(pruned), "id") == list(
        range(5_000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = prefiltered_semi_join(stored_df, keys_df, ["key"])
        assert re.search(
            r"(?s)SortMergeJoin.*Exchange hash.*BroadcastHashJoin",
            get_final_plan(result),
        )
        assert values(result, "id") == list(range(7, 5_000, 100))
