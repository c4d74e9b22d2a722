"""Test curriculum source mixing against manually computed targets and positions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_sorted_tuples
from viromart.llm.curriculum import apply_curriculum, plan_curriculum
from viromart.llm.queries import source_mix, build_training_plan


def make_corpus(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(spark, [(i, *row) for i, row in enumerate(rows)])


def make_schedules(spark, weights: dict):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark, many_partitions):
    # The weights are 1, 2, 3 and 1. Initially only "b" exceeds its cap; redistributing its excess
    # pushes "a" over its cap too.
    rng = random.Random(1)
    varied_sizes = [
        size
        for _ in range(50)
        for split in [rng.randint(1, 99)]
        for size in (split, 100 - split)
    ]
    docs = make_corpus(
        spark, {"B": varied_sizes, "a": [50] * 20, "b": [10, 90], None: [39] * 100}
    )
    plan = build_training_plan(docs)
    expected = [
        (None, 3900, 3350),
        ("B", 5000, 3350),
        ("a", 1000, 3000),
        ("b", 100, 300),
    ]
    assert (
        to_sorted_tuples(plan.select("source", "source_size", "target").distinct())
        == expected
    )

    taken_by_source = Counter()
    for row in plan.collect():
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        taken_by_source[row.source] += row.taken
    assert taken_by_source == {
        None: 86 * 39,
        "B": pytest.approx(3350, abs=5),
        "a": 3000,
        "b": 300,
    }
    assert to_sorted_tuples(
        build_training_plan(docs.repartition(3))
    ) == to_sorted_tuples(plan)


def test_positions_follow_inverse_cdf_of_source_schedule(spark):
    weights = {"flat": [1.0], "rising": [0.0, 2.0], "paused": [3.0, 0.0, 0.0, 3.0]}
    cdfs = {
        "flat": lambda t: t,
        "rising": lambda t: t**2,
        "paused": lambda t: 0.5
        - max(1 - 3 * t, 0) ** 2 / 2
        + max(3 * t - 2, 0) ** 2 / 2,
    }
    docs = make_corpus(
        spark, {"flat": [10] * 100, "rising": [10] * 20, "paused": [10] * 60}
    )
    plan = plan_curriculum(docs, make_schedules(spark, weights))
    samples = sorted(
        (pos, row.source, row.doc_id) for row in plan.collect() for pos in row.positions
    )
    for source, cdf in cdfs.items():
        cdf_values = [
            cdf(pos) for pos, sample_source, _ in samples if sample_source == source
        ]
        assert cdf_values == pytest.approx([(i + 0.5) / 60 for i in range(60)])

    mixed_df = apply_curriculum(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, _, doc_id in samples
    ]


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (i, text, None, "odd")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000])
    ]
    rows += [(None, "no id", None, "odd"), *[(50, "twice over", None, "odd")] * 2]
    excluded_rows = [
        (60, "a", None, "unlisted"),
        (61, "b", None, "negative"),
        (62, "", None, "blank"),
    ]
    docs = documents(spark, rows + excluded_rows)
    weights = {
        "odd": [None, 1.0],
        "negative": [-1.0],
        "blank": [1.0],
        "absent": [5.0],
        None: [],
    }
    plan = plan_curriculum(
        docs, make_schedules(spark, weights), budget_share=9.0, max_epochs=2
    )

    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, *_ in rows]
    expected = [(doc_id, size, 2 * size) for doc_id, size in sizes]
    expected += [(60, 1, 0), (61, 1, 0), (62, 0, 0)]
    assert Counter(to_sorted_tuples(plan, "doc_id", "size", "taken")) == Counter(
        expected
    )
    sample_counts = Counter(
        row.doc_id for row in apply_curriculum(docs, plan).collect()
    )
    assert sample_counts == Counter(2 * [doc_id for doc_id, size in sizes if size])


def test_empty_input_returns_empty_plan(spark):
    assert build_training_plan(documents(spark, [])).isEmpty()


def test_corpus_mix_is_within_tolerance_of_targets(spark, medium):
    mix = source_mix(spark, medium).toPandas()
    source_totals = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    weights = [1 + i % 3 for i in range(len(source_totals))]
    targets = [mix["size"].sum() * weight / sum(weights) for weight in weights]
    assert list(source_totals["target"]) == pytest.approx(targets)
    assert list(source_totals["taken"]) == pytest.approx(targets, rel=0.05)
