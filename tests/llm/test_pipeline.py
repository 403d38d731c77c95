from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tallyhouse.runtime import materialize
from tests.llm.support import replace_words, make_text, with_clashing_columns
from tests.support import rows, table, values

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_TEXTS = {doc_id: make_text(200, doc_id) for doc_id in range(60)}
# Synthetic low-quality documents: ordinary texts with symbols after every word.
LOW_QUALITY_TEXTS = {
    doc_id: make_text(200, doc_id).replace(" ", "### ") for doc_id in range(60, 70)
} | {70: None, 71: ""}
DUPLICATE_TEXTS = {
    80: CLEAN_TEXTS[1].replace("a", "A", 1),
    81: replace_words(CLEAN_TEXTS[2], 100),
}


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in (*CLEAN_TEXTS, *LOW_QUALITY_TEXTS)
    ]
    table("doc_id long, quality int", *labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, tokenizer):
    texts = CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS
    records = [
        (
            doc_id,
            text,
            None if doc_id == 5 else "en",
            "small" if doc_id in range(40, 60) else None,
            None,
        )
        for doc_id, text in [
            *texts.items(),
            (3, CLEAN_TEXTS[3]),
            (None, make_text(200, 99)),
        ]
    ]
    docs, ids_by_stage = table(SCHEMA, *records), []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, with_clashing_columns(docs), folder))
        assert docs.columns == DOCUMENT_COLUMNS and set(rows(docs)) <= set(records)
        ids_by_stage.append(values(docs, "doc_id"))
    after_quality, after_exact_dedup, after_near_dedup, after_mixing = ids_by_stage
    assert after_quality == [*sorted([*CLEAN_TEXTS, 3]), 80, 81, None]
    assert after_exact_dedup == [0, *range(2, 60), 80, 81]
    assert after_near_dedup == after_exact_dedup[:-1]
    assert set(after_mixing) < set(after_near_dedup) and 20 < len(after_mixing) < 40

    token_counts = Counter()
    for doc_id, length in rows(STAGES[-1][1](spark, docs, folder), "doc_id", "length"):
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(tokenizer.encode(texts[doc_id])) + 1 for doc_id in after_mixing
    }


def test_empty_input_produces_empty_output(spark, folder):
    table(SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert rows(run(spark, folder)) == []
