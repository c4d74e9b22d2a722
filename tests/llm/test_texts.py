"""Unit tests for the array helpers, tokenizer, Hilbert curve and optimiser (no Spark needed)."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS
from viromart.llm import texts as tx
from viromart.llm.hilbert import hilbert_keys
from viromart.llm.optimise import minimise
from viromart.llm.texts import RaggedArray
from viromart.llm.tokenizer import BatchEncoder, EncodeFn, Tokenizer

FRAGMENTS = [*"ab AZ ~ \n\t.'9▁āΣé́ 語", "the", "'s", "<|endoftext|>", "</s>", "x" * 9]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)


def test_iter_slices_preserves_texts_and_order():
    texts = [None, "a" * 50, "", "bb", "c" * 500, "d"] * 3
    slices = list(tx.iter_slices(pa.array(texts), size=60))
    assert len(slices) > 3
    assert [text for batch in slices for text in batch.to_pylist()] == [
        text or "" for text in texts
    ]


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    text_bytes = tx.to_utf8_bytes(tx.pad_with_spaces(pa.array(texts)))
    hashes = tx.hash_words(text_bytes, text_bytes.values != ord(" "))
    words = [[word for word in text.split(" ") if word] for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.lists(st.integers(0, 3), max_size=9), min_size=1), st.integers(1, 5))
def test_ngrams_do_not_cross_row_boundaries(rows, ngram_size):
    tokens = RaggedArray(
        np.array(sum(rows, []), np.uint64), tx.lengths_to_offsets(list(map(len, rows)))
    )
    buckets, counts = tx.count_buckets(31, tx.hash_ngrams(tokens, ngram_size))
    for row, actual in zip(
        rows, RaggedArray(counts, buckets.offsets).rows(), strict=True
    ):
        expected = Counter(
            tuple(row[i : i + ngram_size]) for i in range(len(row) - ngram_size + 1)
        )
        assert sorted(actual) == sorted(expected.values())


@cache
def library_encoder(name: str) -> EncodeFn:
    return Tokenizer.from_file(name).encoder()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
@settings(deadline=None, max_examples=200)
@given(batches=st.lists(TEXTS, max_size=3))
def test_wordwise_encoding_matches_full_text_encoding(name, batches):
    encode = library_encoder(name)
    small_cache_encoder = BatchEncoder(encode, memo_bytes=300)
    for texts in [EDGE_CASE_TEXTS[1:], *batches]:
        token_ids = small_cache_encoder.by_word(pa.array(texts))
        assert [row.tolist() for row in token_ids.rows()] == [
            encode(text) for text in texts
        ]


def test_detects_wordwise_tokenizers_and_rejects_unknown_formats():
    names = ("word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.json")
    assert [Tokenizer.from_file(name).is_wordwise() for name in names] == [
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.from_file("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    grid = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_optimiser_converges_to_lasso_solution():
    target = np.array([3.0, -2.0, 0.2, 0.0])
    curvature = np.array([1.0, 10.0, 2.0, 5.0])

    def objective(params):
        return curvature @ (params - target) ** 2 / 2, curvature * (params - target)

    solution = minimise(objective, np.ones(4), l1=1.0, tolerance=1e-12)
    assert solution == pytest.approx([2.0, -1.9, 0.0, 0.0], abs=1e-5)
