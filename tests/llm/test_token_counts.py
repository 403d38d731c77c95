import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import jobs
from tallyhouse.llm.byte_bpe import Encoder
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.sources.tables import read_table
from tests.llm.support import make_documents, make_text
from tests.support import assert_rows, get_final_plan, rows

TEXT_FRAGMENTS = [
    *" \n\t\r'stmdS1!é\xa0 　\x1c\x85\x00²中😀́",
    "re",
    "ve",
    "ll",
    "  ",
    "aa",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|end", "oftext|>"])
).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY | st.text(), min_size=1, max_size=8))
def test_token_ids_match_reference_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    tokens = [*sorted(ByteLevel.alphabet()), "ab", "bc", "abc"]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    toy_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    toy_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    toy_tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    n_tokens, n_whole_tokens = Encoder.load(path).count(pa.array(["abc", "bc"]))
    assert (n_tokens.tolist(), n_whole_tokens.tolist()) == ([2, 1], [0, 1])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_rows_without_shuffle(encoder, tokenizer):
    long_text = make_text(100_000, 1)
    long_word = "ab" * 5_000
    edge_cases = [
        (1, None),
        (2, ""),
        *[(3, "the end")] * 2,
        (None, "é"),
        (4, long_text),
        (5, long_word),
    ]
    counts_df = count_tokens(make_documents(edge_cases), encoder).drop("n_whole_tokens")
    texts = [(doc_id, text or "") for doc_id, text in edge_cases]
    assert_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), len(tokenizer.encode(text)))
            for doc_id, text in texts
        ],
    )
    assert "Exchange" not in get_final_plan(counts_df)
    assert rows(count_tokens(make_documents([]), encoder)) == []


def test_job_counts_match_reference_tokenizer(spark, data_dir, tokenizer):
    expected = []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        n_tokens = len(tokenizer.encode(text))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert_rows(
        jobs.document_token_counts(spark, data_dir).drop("n_whole_tokens"), expected
    )
