"""Compute exact token counts using the whole-token fast path in :mod:`tallyhouse.llm.byte_bpe`."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length

from tallyhouse.llm.byte_bpe import Encoder
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.texts import slice_batches

# Larger slices have a higher share of duplicate pre-tokens, which only need to be merged once.
_SLICE_BYTES = 4 << 20


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` per row, with no shuffle.

    ``n_whole_tokens`` counts the tokens resolved without BPE merges. No special tokens are added,
    but a special token's string within a text counts as that token. Null and empty texts have no
    tokens, and long texts are not truncated. Duplicate rows and rows with a null id are counted
    like any other. Extra columns are ignored, and empty input returns no rows.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            n_tokens, n_whole_tokens = encoder.count(batch["text"])
            counts = {
                "n_bytes": batch["n_bytes"],
                "n_tokens": n_tokens,
                "n_whole_tokens": n_whole_tokens,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    prepared_df = select_id_and_text(docs).withColumns(
        {"n_bytes": octet_length("text").cast("long"), "text": make_valid_utf8("text")}
    )
    return prepared_df.mapInArrow(
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long",
    )
