"""Tests for token counts and their cache, using the tokenizer libraries as a reference."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import read_rows, to_sorted_tuples
from viromart.llm.queries import document_token_counts
from viromart.llm.token_counts import count_tokens
from viromart.llm.tokenizer import Tokenizer


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_token_counts_match_tokenizer_library(spark, name, many_partitions):
    tokenizer = Tokenizer.from_file(name)
    encode = tokenizer.encoder()
    long_text = generate_prose(random.Random(1), 60_000)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (50, "x"),
        (50, "x"),
        (50, "x y"),
    ]
    expected = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    assert to_sorted_tuples(count_tokens(documents(spark, rows), tokenizer)) == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer, other_tokenizer = map(
        Tokenizer.from_file, ("piece_bpe_32k.model", "word_bpe_49k.json")
    )
    partition_dir = tmp_path / f"tokenizer={tokenizer.version}"
    partition_dir.mkdir()
    # Seed the cache with a deliberately wrong count to verify that hits are not re-encoded.
    seed_entries = {
        "digest": [hashlib.sha256(b"known").digest()] * 2,
        "n_tokens": [999] * 2,
    }
    pq.write_table(pa.table(seed_entries), partition_dir / "earlier.parquet")

    def get_counts_and_cache_size(texts, active_tokenizer=tokenizer):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), active_tokenizer, str(tmp_path)
        )
        return [row[-1] for row in to_sorted_tuples(counts_df)], pq.read_table(
            partition_dir
        ).num_rows

    assert get_counts_and_cache_size(["known", "a b", "a b", "a▁b", None, ""]) == (
        [999, 2, 2, 2, 0, 0],
        4,
    )
    assert get_counts_and_cache_size(["a b", "known"]) == ([2, 999], 4)
    assert get_counts_and_cache_size(["a b", "a b c"]) == ([2, 3], 5)
    assert get_counts_and_cache_size(["known"], active_tokenizer=other_tokenizer) == (
        [1],
        5,
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("word_bpe_49k.json", "a b"),
        ("byte_bpe_50k.json", "a\nb"),
        ("piece_bpe_32k.model", "a\nb"),
    ],
)
def test_normalisation_preserves_newlines_for_newline_sensitive_tokenizers(
    spark, name, expected
):
    normalised = Tokenizer.from_file(name).normalised(lit("a\nb"))
    assert to_sorted_tuples(spark.range(1).select(normalised)) == [(expected,)]


def test_empty_input_produces_empty_output(spark):
    assert count_tokens(
        documents(spark, []), Tokenizer.from_file("piece_bpe_32k.model")
    ).isEmpty()


def test_corpus_token_counts_match_sentencepiece(spark, medium):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row in read_rows(medium, "documents")
        for count in [len(processor.encode(row["text"]))]
    ]
    assert to_sorted_tuples(document_token_counts(spark, medium)) == sorted(expected)
