"""Test sequence packing with an exact round trip through the tokenizer library."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_prose
from tests.support import read_rows, to_sorted_tuples
from viromart.llm.packing import assemble_sequences, pack_documents
from viromart.llm.queries import packed_pieces
from viromart.llm.tokenizer import Tokenizer


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file("word_bpe_49k.json")


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def sort_and_validate_pieces(pieces, sequence_length):
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous."""
    sorted_pieces = sorted(
        pieces.collect(), key=lambda row: (row.sequence_id, row.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


def test_every_row_round_trips_through_packed_sequences(
    spark, tokenizer, many_partitions
):
    rng = random.Random(1)
    encode = tokenizer.encoder()
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_prose(rng, n) for n in (5, 50, 500, 50_000))]
        )
    )
    texts[None] = "without an id"
    rows = [*texts.items(), *[(12, texts[12])] * 2]
    pieces = pack_documents(
        documents(spark, rows), tokenizer, end_id=1, sequence_length=100
    )

    reconstructed = defaultdict(list)
    token_stream = []
    for piece in sort_and_validate_pieces(pieces, 100):
        assert piece.start == len(reconstructed[piece.doc_id, piece.copy])
        reconstructed[piece.doc_id, piece.copy] += unpack_ids(piece.ids)
        token_stream += unpack_ids(piece.ids)
    expected_keys = [*((doc_id, 0) for doc_id in texts), (12, 1), (12, 2)]
    assert reconstructed == {
        (doc_id, copy): [*encode(texts[doc_id] or ""), 1]
        for doc_id, copy in expected_keys
    }

    sequences = to_sorted_tuples(
        assemble_sequences(pieces, 7, 100), "sequence_id", "ids"
    )
    padding = [7] * (-len(token_stream) % 100)
    assert [
        i for _, ids in sequences for i in unpack_ids(ids)
    ] == token_stream + padding


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, tokenizer):
    rng, languages = random.Random(2), list(SYLLABLES)
    docs = documents(
        spark, [(i, generate_prose(rng, 150, languages[i % 3])) for i in range(150)]
    )
    pieces, repartitioned_pieces = (
        pack_documents(df, tokenizer, 1) for df in (docs, docs.repartition(3))
    )
    language_order = [
        piece.doc_id % 3
        for piece in sort_and_validate_pieces(pieces, 2048)
        if piece.start == 0
    ]
    assert sum(prev != curr for prev, curr in pairwise(language_order)) <= 15
    assert to_sorted_tuples(pieces) == to_sorted_tuples(repartitioned_pieces)


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, tokenizer):
    pieces = pack_documents(documents(spark, [(1, "a b c")]), tokenizer, end_id=1)
    (sequence,) = assemble_sequences(pieces, pad_id=0).collect()
    assert (
        sequence.n_tokens,
        sequence.piece_offsets,
        len(unpack_ids(sequence.ids)),
    ) == (4, [0], 4)


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, end_id=1).isEmpty()


def test_corpus_piece_checksums_match_token_ids(spark, tokenizer, small):
    encode = tokenizer.encoder()
    token_ids_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 1]
        for row in read_rows(small, "documents")
    }
    pieces = sort_and_validate_pieces(packed_pieces(spark, small), 2048)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
