"""Test SuperMinHash and near-duplicate grouping against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_same_rows, to_sorted_tuples
from viromart.llm import near_duplicates
from viromart.llm import texts as tx
from viromart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from viromart.llm.plain_sql import NEAR_DUPLICATE_GROUPS_SQL
from viromart.llm.queries import near_duplicate_groups
from viromart.llm.superminhash import compute_shingle_sets, compute_signatures
from viromart.llm.texts import RaggedArray


def make_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_components(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets, labels = [make_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def generate_near_duplicate_corpus() -> list[str | None]:
    """Generate edited copies and shared-prefix texts near the threshold, and a transitive chain."""
    rng = random.Random(1)
    original = words(rng, 120)
    prefix = words(rng, 100)
    chain_words = words(rng, 400)
    edited = [
        [
            f"{word}{rng.random()}" if rng.random() < edits / 120 else word
            for word in original
        ]
        for edits in [0, 1, 2, 3, 5, 7] * 15
    ]
    shared_prefix = [prefix + words(rng, rng.randint(9, 40)) for _ in range(80)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    at_threshold = [[f"w{i}" for i in range(count)] for count in (9, 11, 14, 40, 49)]
    texts = [
        " ".join(text) for text in [*edited, *shared_prefix, *chain, *at_threshold]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\x0b B ",
        "É",
        "é",
        " ".join(words(rng, 100_000)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [text or "" for text in generate_near_duplicate_corpus()]
    shingle_sets = compute_shingle_sets(pa.array(texts), width)
    assert shingle_sets.lengths.tolist() == [
        len(make_shingles(text, width)) for text in texts
    ]


def test_early_termination_matches_full_permutation_signatures():
    signature_size, lengths = 12, [1, 0, 2, 7, 60]
    values = np.random.default_rng(1).integers(
        1 << 63, size=sum(lengths), dtype=np.uint64
    )
    sets = RaggedArray(values, tx.lengths_to_offsets(lengths))
    expected = np.full(
        (len(lengths), signature_size), np.iinfo(np.uint64).max, np.uint64
    )
    for element, row_idx in zip(values, sets.row_numbers()):
        slots = list(range(signature_size))
        draws = tx.mix64(
            element
            + tx.GOLDEN_RATIO_64 * np.arange(1, signature_size + 1, dtype=np.uint64)
        ).tolist()
        for rank, draw in enumerate(draws):
            fraction, swap_bits = divmod(draw, 1 << 24)
            swap_idx = rank + (swap_bits * (signature_size - rank) >> 24)
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            expected[row_idx, slots[rank]] = min(
                expected[row_idx, slots[rank]], rank << 40 | fraction
            )
    assert (compute_signatures(sets, signature_size) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    signature_size, trials = 128, 600
    universes = np.random.default_rng(2).integers(
        1 << 63, size=(trials, 60), dtype=np.uint64
    )
    left, right = (
        compute_signatures(
            RaggedArray(subsets.ravel(), 45 * np.arange(trials + 1)), signature_size
        )
        for subsets in (universes[:, :45], universes[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / signature_size


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    texts = generate_near_duplicate_corpus()
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(width)
    )
    assert to_sorted_tuples(groups_df) == brute_force_components(texts, width)


def test_finds_pairs_missed_by_bucket_centres(spark, monkeypatch, many_partitions):
    original_fn = near_duplicates._pairs_with_centres

    def pair_two_member_buckets(members):
        return original_fn(members.where("crowd = 2"))

    monkeypatch.setattr(near_duplicates, "_pairs_with_centres", pair_two_member_buckets)
    texts = generate_near_duplicate_corpus()[:150]
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(2)
    )
    assert to_sorted_tuples(groups_df) == brute_force_components(texts, 2)


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, [*rows, (7, "one text"), (7, "two texts"), (8, "one text")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (None, "a b"),
        (2, "A  b"),
        (4, None),
        (5, None),
        (6, ""),
        (7, "two texts"),
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_deduplication_is_independent_of_row_order(spark):
    duplicates = [
        (1, "a b", "aa", "first"),
        (1, "a b", None, "second"),
        (1, "a b", "bb", None),
    ]
    forward = to_sorted_tuples(
        drop_near_duplicates(documents(spark, duplicates)), "lang", "source"
    )
    backward = to_sorted_tuples(
        drop_near_duplicates(documents(spark, duplicates[::-1])), "lang", "source"
    )
    assert len(forward) == 1 and forward == backward


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_corpus_groups_match_reference_sql(spark, small):
    connection = duckdb.connect()
    connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, small).toArrow(), expected)
