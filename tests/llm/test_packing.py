import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import pack_documents, assemble_sequences
from tallyhouse.sources.tables import read_table
from tests.llm.support import make_documents, make_text, words
from tests.support import rows


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def collect_in_sequence_order(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def test_packs_every_token_exactly_once_without_gaps(spark, data_dir, tokenizer):
    texts = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in collect_in_sequence_order(
        jobs.packed_piece_checksums(spark, data_dir)
    ):
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)


def test_fills_window_by_descending_bm25_score_against_seed_document(encoder):
    rng, vocabulary = random.Random(3), words(60, 3)
    bags = [Counter(rng.choices(vocabulary, k=rng.randint(5, 30))) for _ in range(30)]
    doc_freqs = Counter(w for bag in bags for w in bag)
    avg_doc_length = np.mean([b.total() for b in bags])

    def bm25(seed_id: int, doc_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bags[doc_id].total() / avg_doc_length)
        return sum(
            math.log1p((30.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for word, tf in bags[doc_id].items()
            if word in bags[seed_id]
        )

    docs = make_documents(
        {doc_id: " ".join(bag.elements()) for doc_id, bag in enumerate(bags)}
    )
    remaining_ids = set(range(30))
    for piece in collect_in_sequence_order(pack_documents(docs, encoder, window=300)):
        if piece.offset == 0:
            seed_id = piece.doc_id
        else:
            assert bm25(seed_id, piece.doc_id) == pytest.approx(
                max(bm25(seed_id, d) for d in remaining_ids)
            )
        remaining_ids.discard(piece.doc_id)
    assert not remaining_ids


def test_distributes_duplicate_texts_across_shards(encoder):
    pieces_df = pack_documents(
        make_documents(dict.fromkeys(range(600), make_text(36, 1))),
        encoder,
        shard_words=6_000,
    )
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces_df.where("start = 0").collect()
    )
    assert docs_per_shard.total() == 600 and max(docs_per_shard.values()) < 100


def test_edge_case_rows_round_trip(encoder, tokenizer):
    long_text = make_text(30_000, 2)
    edge_cases = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b"), (4, long_text)]
    unpacked = defaultdict(list)
    for piece in collect_in_sequence_order(
        pack_documents(make_documents(edge_cases), encoder, window=64, end_id=7)
    ):
        unpacked[piece.doc_id] += unpack_token_ids(piece.ids)
    a_ids, b_ids, long_ids = (
        [*tokenizer.encode(text).ids, 7] for text in ("a", "b", long_text)
    )
    assert unpacked == {1: [7], 2: [7], 3: a_ids + a_ids, None: b_ids, 4: long_ids}
    assert rows(pack_documents(make_documents([]), encoder)) == []


def test_pads_sequence_unless_length_is_power_of_two(encoder):
    def build_sequences(n_null_docs: int) -> list[list[int]]:
        pieces_df = pack_documents(
            make_documents(dict.fromkeys(range(n_null_docs))),
            encoder,
            window=8,
            end_id=7,
        )
        return [
            unpack_token_ids(ids)
            for _, _, ids in rows(assemble_sequences(pieces_df, 8, pad_id=9))
        ]

    assert build_sequences(11) == [[7] * 8, [7, 7, 7, 9, 9, 9, 9, 9]]
    assert build_sequences(4) == [[7] * 4]
