import hashlib
from collections import Counter
from contextlib import closing

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.exact_dedup import (
    KEY_BITS,
    Directory,
    HashIndex,
    build_index,
    drop_exact_duplicates,
)
from tests.llm.support import make_documents, make_text
from tests.support import DuckDBRunner, assert_rows, get_final_plan, rows

# Skewed input: a third of the rows share one text; the rest form duplicate groups of two or three.
TEXTS = {
    doc_id: "Hot" if doc_id % 3 == 0 else f"text {doc_id % 50}" for doc_id in range(200)
}


def brute_force_dedup(texts: dict) -> list[tuple]:
    normalized = {
        doc_id: (text or "").encode().lower() for doc_id, text in texts.items()
    }
    canonical_ids = {text: doc_id for doc_id, text in sorted(normalized.items())}
    group_sizes = Counter(normalized.values())
    return [
        (
            doc_id,
            canonical_ids[text],
            group_sizes[text],
            canonical_ids[text] == doc_id,
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in normalized.items()
    ]


def test_job_matches_reference_sql_without_python_udfs(spark, data_dir):
    groups_df = jobs.exact_duplicates(spark, data_dir)
    with closing(DuckDBRunner(data_dir)) as database:
        assert_rows(groups_df, database.execute(jobs.EXACT_DUPLICATES_SQL).fetchall())
    assert "Python" not in get_final_plan(groups_df)


@pytest.mark.parametrize("key_bits", [0, 3])
def test_hash_collisions_are_resolved_by_byte_comparison(key_bits):
    index = build_index(make_documents(TEXTS), capacity=16, key_bits=key_bits)
    assert_rows(index.groups(), brute_force_dedup(TEXTS))
    assert len(set(rows(index.chains, "key", "link"))) == 51


def test_directory_doubles_and_splits_only_overflowing_buckets(spark):
    index = build_index(
        make_documents(TEXTS), capacity=13, directory=Directory.even(spark, 1)
    )
    keys = {key for (key,) in rows(index.chains, "key")}
    buckets = Counter(rows(index.directory.slots, "bucket", "local_depth"))

    def count_keys(bucket: int, depth: int) -> int:
        return sum((key ^ bucket) >> (KEY_BITS - depth) == 0 for key in keys)

    assert len({depth for _, depth in buckets}) > 1
    for (bucket, depth), slot_count in buckets.items():
        assert slot_count == 1 << (index.directory.depth - depth)
        assert count_keys(bucket, depth) <= 13 < count_keys(bucket, depth - 1)
    assert max(Counter(rows(index.pointers, "key", "page")).values()) < 26
    assert_rows(index.groups(), brute_force_dedup(TEXTS))


def test_saved_index_finds_duplicates_in_new_documents(spark, tmp_path):
    indexed_df = make_documents(TEXTS)
    incoming_df = make_documents({500: "HOT", 501: "Text 49", 502: "new", 503: None})
    build_index(indexed_df, capacity=4, key_bits=3).save(f"{tmp_path}/index")
    assert rows(
        HashIndex.open(spark, f"{tmp_path}/index").find(incoming_df, indexed_df)
    ) == [
        (500, 198),
        (501, 199),
    ]


def test_matching_is_case_insensitive_for_ascii_only():
    long_text = make_text(200_000, 1)
    texts = [
        None,
        "",
        " ",
        "ÄB",
        "Äb",
        "äb",
        "K",
        "k",
        "K",
        long_text,
        long_text,
        long_text + ".",
    ]
    texts_by_id = dict(enumerate(texts))
    assert_rows(
        build_index(make_documents(texts_by_id)).groups(),
        brute_force_dedup(texts_by_id),
    )


def test_keeps_one_row_per_duplicate_group_and_preserves_columns():
    docs_df = make_documents(
        [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (3, "b")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text", "key") == [
        (2, "A", "extra"),
        (3, "b", "extra"),
    ]
    assert rows(drop_exact_duplicates(make_documents([]))) == []
