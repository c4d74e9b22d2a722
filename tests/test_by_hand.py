"""Test statistics, QC screens and summaries against hand-computed values on small tables."""

from __future__ import annotations

from math import erfc, exp, log, sqrt

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.support import build_study_tables, to_sorted_tuples, write_tables
from viromart.plans.ecology.diversity import (
    sample_alpha_diversity,
    sample_beta_diversity,
    study_richness_estimate,
)
from viromart.plans.genomics.structure import genome_architecture
from viromart.plans.inference.votu_tests import (
    indicator_votus,
    log_ratio_effect_size,
    votu_prevalence_test,
    votu_rank_sum_test,
)
from viromart.plans.quality.artefacts import (
    study_specific_votus,
    uneven_coverage_screen,
)

# One row per sample: study, case flag, and RPKM values for four vOTUs.
STUDIES, IS_CASE, RPKM = zip(
    ("A", True, [8, 2, 0, 0]),
    ("A", True, [4, 4, 0, 0]),
    ("A", False, [1, 4, 0, 0]),
    ("A", False, [4, 4, 4, 0]),
    ("B", True, [2, 0, 0, 0]),
    ("B", False, [0, 0, 0, 5]),
    ("B", False, [0, 0, 0, 0]),
)


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    tables = build_study_tables(np.array(RPKM), IS_CASE, STUDIES)
    return write_tables(tmp_path_factory.mktemp("study"), **tables)


@pytest.fixture(params=[1, 1000])
def scaled_study(request, tmp_path) -> str:
    """Write the study tables with the first sample's abundances scaled by a constant factor."""
    rpkm = np.array(RPKM)
    rpkm[0] *= request.param
    return write_tables(tmp_path, **build_study_tables(rpkm, IS_CASE, STUDIES))


def assert_rows_approx_equal(actual_df: DataFrame, *expected: tuple) -> None:
    assert to_sorted_tuples(actual_df) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_rank_sum_counts_ties_as_half_and_absences_as_zero(spark, study):
    # Cases 8, 4 and 2 contribute 4, 3.5 and 3 to U against controls 1, 4, 0 and 0.
    # Correcting for the two ties gives a variance of 54 / 7.
    z = (10.5 - 6) / sqrt(54 / 7)
    p = erfc(z / sqrt(2))
    assert_rows_approx_equal(
        votu_rank_sum_test(spark, study), ("c000", 5, 10.5, z, p, p)
    )
    assert_rows_approx_equal(
        votu_rank_sum_test(spark, study, min_detections=4),
        ("c000", 5, 10.5, z, p, 2 * p),
        ("c001", 4, 6, 0, 1, 1),
    )


def test_odds_ratio_is_stratified_by_study(spark, tmp_path):
    # The odds ratio is 3 in each study, but would be 4 if they were pooled.
    presence = np.array([[1, 1, 1, 0, 1, 0] + [1, 0, 1, 0, 0, 0]]).T
    is_case = [1, 1, 1, 1, 0, 0] + [1, 1, 0, 0, 0, 0]
    path = write_tables(
        tmp_path, **build_study_tables(presence, is_case, ["A"] * 6 + [None] * 6)
    )
    assert_rows_approx_equal(
        votu_prevalence_test(spark, path), ("c000", 4, 2, 3, 5 / 8)
    )


def test_prevalence_statistics_are_null_for_zero_denominator(spark, study):
    assert_rows_approx_equal(
        votu_prevalence_test(spark, study),
        ("c000", 3, 2, None, 2),
        ("c001", 2, 2, None, None),
        ("c002", 0, 1, 0, 1),
        ("c003", 0, 1, 0, 1 / 2),
    )


def test_log_ratio_effect_size_is_scale_invariant(spark, scaled_study):
    assert_rows_approx_equal(
        log_ratio_effect_size(spark, scaled_study),
        ("c000", 3, 2, log(2) / 3, -log(2) / 2, 5 / 6 / sqrt(7 / 18)),
        ("c001", 2, 2, -log(2) / 2, log(2) / 2, -sqrt(2)),
    )


def test_alpha_diversity_is_scale_invariant(spark, scaled_study):
    shannon = -0.8 * log(0.8) - 0.2 * log(0.2)
    assert_rows_approx_equal(
        sample_alpha_diversity(spark, scaled_study),
        ("s000", "ND", 2, shannon, 1 / 0.68, shannon / log(2)),
        ("s001", "ND", 2, log(2), 2, 1),
        ("s002", "NT", 2, shannon, 1 / 0.68, shannon / log(2)),
        ("s003", "NT", 3, log(3), 3, 1),
        ("s004", "ND", 1, 0, 1, None),
        ("s005", "NT", 1, 0, 1, None),
        ("s006", "NT", 0, None, None, None),
    )


def test_beta_diversity_is_within_study_and_one_for_disjoint_samples(spark, study):
    assert_rows_approx_equal(
        sample_beta_diversity(spark, study),
        ("s000", "s001", "A", True, 2, 0, 6 / 18),
        ("s000", "s002", "A", False, 2, 0, 9 / 15),
        ("s000", "s003", "A", False, 2, 1 / 3, 10 / 22),
        ("s001", "s002", "A", False, 2, 0, 3 / 13),
        ("s001", "s003", "A", False, 2, 1 / 3, 4 / 20),
        ("s002", "s003", "A", True, 2, 1 / 3, 7 / 17),
        ("s004", "s005", "B", False, 0, 1, 1),
    )


def test_indicator_value_is_specificity_times_fidelity(spark, study):
    assert_rows_approx_equal(
        indicator_votus(spark, study),
        ("c000", "ND", 56 / 71, 1, 56 / 71),
        ("c001", "ND", 1 / 2, 2 / 3, 1 / 3),
        ("c002", "NT", 1, 1 / 4, 1 / 4),
        ("c003", "NT", 1, 1 / 4, 1 / 4),
    )


def test_richness_estimate_extrapolates_from_singletons(spark, tmp_path):
    presence = [
        [1, 0, 0, 1, 1],
        [0, 1, 0, 1, 1],
        [0, 0, 1, 0, 1],
        [0, 0, 0, 0, 1],
        [0] * 5,
    ]
    tables = build_study_tables(
        np.array(presence), [True] * 4 + [False], ["A"] * 4 + [None]
    )
    assert_rows_approx_equal(
        study_richness_estimate(spark, write_tables(tmp_path, **tables)),
        (None, "NT", 1, 0, 0, 0, 0),
        ("A", "ND", 4, 5, 3, 1, 5 + 3 / 4 * 3 * 2 / 4),
    )


def test_study_specific_votus_require_tenfold_prevalence_and_min_samples(
    spark, tmp_path
):
    # The first 4 of 24 samples belong to study A. The vOTUs occur in the first 6, 7 and 2 samples.
    presence = (np.arange(24)[:, None] < [6, 7, 2]).astype(int)
    tables = build_study_tables(presence, [True] * 24, ["A"] * 4 + ["B"] * 20)
    actual_df = study_specific_votus(spark, write_tables(tmp_path, **tables))
    assert_rows_approx_equal(actual_df, ("c000", "A", 4, 1, 0.1))


def test_flags_coverage_below_half_of_expected_as_uneven(spark, tmp_path):
    facts = [
        dict(sample_id=i, votu_id=1, mean_depth=depth, covered_fraction=covered)
        for i, (depth, covered) in enumerate([(1, 0.31), (1, 0.32), (0, 0), (1, None)])
    ]
    votus = [dict(votu_id=1, contig_id="c")]
    path = write_tables(tmp_path, fact_votu_metrics=facts, dim_viral_taxonomy=votus)
    assert_rows_approx_equal(
        uneven_coverage_screen(spark, path), ("c", 2, 1, 0.315 / (1 - exp(-1)))
    )


def test_overlapping_reversed_and_out_of_bounds_genes_count_each_base_once(
    spark, tmp_path
):
    superseded = ("g1", 1, 50, -1)
    latest = ("g1", 11, 30, 1)
    other_genes = [
        ("g2", 21, 40, -1),
        ("g3", 60, 50, -1),
        ("g4", 91, 120, 1),
        ("g5", None, 70, -1),
    ]
    columns = ("viral_gene_id", "gene_start", "gene_end", "strand")
    genes = [
        dict(zip(columns, gene), gene_id=i, contig_id="c")
        for i, gene in enumerate([superseded, *other_genes, latest])
    ]
    quality = [dict(quality_id=1, contig_id="c", virus_length_bp=100)]
    path = write_tables(
        tmp_path, dim_gene_annotations=genes, dim_quality_benchmarks=quality
    )
    assert_rows_approx_equal(genome_architecture(spark, path), ("c", 5, 40, 0.4, 50, 2))
