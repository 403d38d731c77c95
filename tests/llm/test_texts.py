import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import replace_spans
from tallyhouse.llm.texts import slice_batches, to_utf8_buffer, tokenize_words
from tests.llm.support import make_documents
from tests.support import rows, table


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé€ \n\t.", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    tokens = tokenize_words(column)
    buffer = to_utf8_buffer(column)[0]
    words = [
        buffer[start:end].lower()
        for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    for text, start, end in zip(
        texts, tokens.offsets[:-1], tokens.offsets[1:], strict=True
    ):
        assert words[start:end] == (text or "").encode().lower().split()
    word_hash_pairs = set(zip(words, tokens.hashes, strict=True))
    assert len(word_hash_pairs) == len(set(words)) == len(set(tokens.hashes))


def test_batch_slices_are_bounded_and_preserve_all_rows():
    texts = ["a" * 5_000, None, *["b" * 100] * 50, *[""] * 100]
    batches = list(slice_batches([pa.record_batch({"text": texts})], size=1_000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 16


def test_replace_spans_merges_overlapping_and_adjacent_spans():
    docs = make_documents({1: "äbcdefghij", 2: "whole", 3: "clean", 4: None})
    spans = [(1, 1, 3), (1, 2, 4), (1, 4, 5), (1, 7, 9), (1, 7, 8), (2, 0, 5)]
    cleaned_df = replace_spans(
        docs, table("doc_id long, start long, end long", *spans), "#"
    )
    assert cleaned_df.columns == docs.columns
    assert rows(cleaned_df, "doc_id", "text") == [
        (1, "ä#fg#j"),
        (2, "#"),
        (3, "clean"),
        (4, None),
    ]
