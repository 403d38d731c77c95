"""Check that results are independent of partitioning, so tasks can be retried after executor loss."""

import pytest
from pyspark.sql.functions import col, desc, lit

from tallyhouse.llm import exact_dedup, jobs, near_dedup, substring_dedup
from tallyhouse.runtime import run_in_parallel
from tests.llm.support import make_documents, replace_words, make_text
from tests.support import rows

# Distinct texts, exact duplicates, near-duplicates, and texts that share one passage.
TEXTS = [
    *(make_text(120, seed) for seed in range(20)),
    *[make_text(120, 0)] * 20,
    *(replace_words(make_text(120, 1), pos) for pos in range(10)),
    *(f"{make_text(70, seed)} {make_text(60, 2)}" for seed in range(20, 30)),
    None,
]

OPERATORS = {
    "exact copies": lambda docs: exact_dedup.build_index(docs, capacity=16).groups(),
    "near copies": near_dedup.near_duplicate_classes,
    "passages": substring_dedup.repeated_passages,
    "mixing": lambda docs: jobs.mix_decisions(docs).drop("probability"),
    "packing": jobs.piece_list,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_independent_of_partitioning_and_row_order(name):
    source = (col("doc_id") % 2).cast("string")
    docs = make_documents(enumerate(TEXTS)).withColumns(
        {"source": source, "lang": lit("en")}
    )
    input_dfs = [
        docs.coalesce(1),
        docs.repartition(7).sortWithinPartitions(desc("doc_id")),
    ]
    coalesced_rows, repartitioned_rows = run_in_parallel(
        rows, map(OPERATORS[name], input_dfs)
    )
    assert coalesced_rows and coalesced_rows == repartitioned_rows
