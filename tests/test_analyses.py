"""Tests for analyses with no SQL equivalent, using brute-force references on dense matrices."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    read_detections,
    profiles,
    query,
    read_rows,
    build_study_tables,
    to_sorted_tuples,
    write_tables,
)
from viromart.plans.ecology.composition import approx_taxon_richness, merge_richness
from viromart.plans.ecology.diversity import sample_ordination
from viromart.plans.ecology.mapping import approx_rpkm_quantiles, rarefy_read_counts
from viromart.plans.genomics.gene_functions import function_enrichment
from viromart.plans.genomics.markers import gene_sharing_clusters, taxonomy_propagation
from viromart.plans.inference.count_model import count_model_differential
from viromart.sources.snapshots import Snapshot


def write_marker_tables(
    tmp_path, markers: dict[str, list[str]], families: dict[str, str]
) -> str:
    lineages = {
        contig: f"Viruses;r;k;p;c;o;{family}" for contig, family in families.items()
    }
    taxonomy = [
        dict(votu_id=votu_id, contig_id=contig, predicted_taxonomy=lineages.get(contig))
        for votu_id, contig in enumerate(markers)
    ]
    genes = [
        dict(contig_id=contig, genomad_marker=m)
        for contig, contig_markers in markers.items()
        for m in contig_markers
    ]
    return write_tables(
        tmp_path, dim_viral_taxonomy=taxonomy, dim_gene_annotations=genes
    )


def within_cohort_sum_of_squares(matrix: np.ndarray, is_case: np.ndarray) -> float:
    return sum(
        len(cohort) * cohort.var(axis=0).sum()
        for cohort in (matrix[is_case], matrix[~is_case])
    )


@pytest.mark.parametrize("data", ["awkward", "small", "medium"])
def test_ordination_matches_dense_svd(spark, request, data):
    data_dir = request.getfixturevalue(data)
    matrix = profiles(data_dir, "contig_id")
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    ordination = sample_ordination(spark, data_dir).toPandas().set_index("sample_name")
    assert sorted(ordination.index) == sorted(matrix.index)
    for axis, column in enumerate(["pc1", "pc2"]):
        expected = left_vectors[:, axis] * singular_values[axis]
        actual = ordination.loc[matrix.index, column]
        error = min(
            np.linalg.norm(actual - expected), np.linalg.norm(actual + expected)
        )
        assert error < 0.01 * singular_values[axis]


def test_richness_estimates_are_accurate_and_mergeable_across_studies(
    spark, medium, tmp_path
):
    facts = read_detections(medium)
    overall_df = approx_taxon_richness(spark, medium, str(tmp_path))
    sketches_df = Snapshot.latest(spark, str(tmp_path)).read("richness_sketches")
    study = facts["study_accession"].mode()[0]
    study_df = merge_richness(sketches_df.where(sketches_df.study_accession == study))
    study_facts = facts[facts["study_accession"] == study]
    for estimates_df, rows in [(overall_df, facts), (study_df, study_facts)]:
        with_totals = pd.concat([rows, rows.assign(cohort_type="ALL")])
        groups = with_totals.groupby(["family", "cohort_type"])
        assert estimates_df.count() == len(groups)
        for family, cohort, n_detections, n_votus, n_samples in estimates_df.collect():
            group = groups.get_group((family, cohort))
            assert n_detections == len(group)
            assert n_votus == pytest.approx(group["votu_id"].nunique(), rel=0.03)
            assert n_samples == pytest.approx(group["sample_id"].nunique(), rel=0.03)


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    quality = pd.DataFrame(read_rows(data_dir, "dim_quality_benchmarks"))
    tiers = quality[["quality_id", "checkv_quality"]]
    groups = (
        read_detections(data_dir)
        .merge(tiers)
        .groupby(["cohort_type", "checkv_quality"])["rpkm"]
    )
    quantiles = approx_rpkm_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(groups)
    for cohort, tier, percentile, n, value in quantiles:
        values = np.sort(groups.get_group((cohort, tier)))
        ranks = 1 + np.flatnonzero(values == float(value))
        assert n == len(values)
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_rarefied_samples_have_equal_depth(spark, awkward):
    facts = pd.DataFrame(read_rows(awkward, "fact_votu_metrics")).query(
        "raw_read_count > 0"
    )
    eligible_facts = facts[
        facts.groupby("sample_id")["raw_read_count"].transform("sum") >= 10_000
    ]
    rarefied = rarefy_read_counts(spark, awkward).toPandas()
    assert (
        len(rarefied)
        == len(rarefied.merge(eligible_facts))
        == len(eligible_facts)
        < len(facts)
    )
    assert set(rarefied.groupby("sample_id")["rarefied_count"].sum()) == {10_000}
    assert rarefied["rarefied_count"].between(0, rarefied["raw_read_count"]).all()


@pytest.mark.parametrize("data", ["awkward", "small"])
def test_function_enrichment_matches_exact_hypergeometric_test(spark, request, data):
    data_dir = request.getfixturevalue(data)
    by_contig = query(data_dir, "votu_maxima").set_index("contig_id")
    maxima = by_contig[["rpkm_nd", "rpkm_nt"]].clip(lower=0)
    is_case_enriched = (maxima["rpkm_nd"] >= 2 * maxima["rpkm_nt"])[
        maxima.sum(axis=1) > 0
    ]
    genes = query(data_dir, "known_genes")
    genes = genes[genes["contig_id"].isin(is_case_enriched.index)]
    carriers = genes.groupby("genomad_annotation")["contig_id"].unique()
    background = is_case_enriched[is_case_enriched.index.isin(genes["contig_id"])]
    n = len(background)
    n_enriched = int(background.sum())

    enrichment = function_enrichment(spark, data_dir).toPandas().sort_values("p_value")
    assert sorted(enrichment["genomad_annotation"]) == sorted(carriers.index)
    for row in enrichment.itertuples():
        carrier_flags = is_case_enriched[carriers[row.genomad_annotation]]
        draws, hits = len(carrier_flags), int(carrier_flags.sum())
        upper_tail = range(hits, draws + 1)
        tail_combinations = sum(
            math.comb(n_enriched, k) * math.comb(n - n_enriched, draws - k)
            for k in upper_tail
        )
        assert (row.carriers, row.case_carriers) == (draws, hits)
        assert row.expected == pytest.approx(draws * n_enriched / n)
        assert row.p_value == pytest.approx(tail_combinations / math.comb(n, draws))
    scaled_p_values = (
        enrichment["p_value"] * len(enrichment) / np.arange(1, len(enrichment) + 1)
    )
    assert enrichment["q_value"].tolist() == pytest.approx(
        scaled_p_values[::-1].cummin()[::-1].tolist()
    )


def test_count_model_adjusts_for_study_and_sequencing_depth(spark, tmp_path):
    rng = np.random.default_rng(1)
    study = np.repeat(np.arange(4), 60)
    # Confounders, not real effects: cases are concentrated in some studies and sequenced deeper.
    is_case = rng.random(240) < np.array([0.2, 0.4, 0.6, 0.8])[study]
    depth = np.where(is_case, 3, 1) * rng.lognormal(0, 0.4, 240)
    effect = np.array([2, -2, 1, -1] + [0] * 196)
    baselines = rng.lognormal(2, 0.8, (4, 200))
    means = baselines[study] * depth[:, None] * 2.0 ** np.outer(is_case, effect)
    counts = rng.poisson(rng.gamma(2, means / 2))
    counts = np.column_stack([counts, 5 * is_case, np.zeros(240, int)])
    data_dir = write_tables(
        tmp_path, **build_study_tables(counts, is_case, [f"S{s}" for s in study])
    )

    fits = count_model_differential(spark, data_dir).toPandas().sort_values("contig_id")
    changed = fits[:4]
    unchanged = fits[4:200]
    case_only = fits.iloc[200]
    undetected = fits.iloc[201]
    assert changed["log2_fold_change"].tolist() == pytest.approx(effect[:4], abs=0.5)
    assert (changed["q_value"] < 0.01).all()
    assert 0.01 < (unchanged["p_value"] < 0.05).mean() < 0.1
    z_scores = unchanged["log2_fold_change"] / unchanged["standard_error"]
    assert z_scores.std() == pytest.approx(1, abs=0.2)
    assert unchanged["dispersion"].median() == pytest.approx(0.5, abs=0.15)
    assert 3 < case_only["log2_fold_change"] < 20
    assert undetected["carriers"] == 0 and math.isnan(undetected["p_value"])


def test_count_model_controls_false_positive_rate_on_sparse_counts(spark, tmp_path):
    rng = np.random.default_rng(2)
    is_case = rng.random(160) < 0.5
    prevalence = np.repeat([1, 0.15, 0.008], [20, 600, 200])
    is_present = rng.random((160, 820)) < prevalence
    counts = is_present * (1 + rng.poisson(rng.gamma(2, 20, (160, 820))))
    data_dir = write_tables(
        tmp_path, **build_study_tables(counts, is_case, ["S0", "S1"] * 80)
    )
    fits = count_model_differential(spark, data_dir).toPandas()
    tested = fits.dropna(subset="q_value")
    assert len(tested) >= 600 and tested["carriers"].min() > 2
    assert 0.02 < (tested["p_value"] < 0.05).mean() < 0.08
    assert (tested["q_value"] > 0.05).all()


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_propagation_matches_full_vote_recomputation_per_iteration(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    markers_by_contig = defaultdict(set)
    contigs_by_marker = defaultdict(set)
    for gene in read_rows(data_dir, "dim_gene_annotations"):
        if gene["genomad_marker"] is not None:
            markers_by_contig[gene["contig_id"]].add(gene["genomad_marker"])
            contigs_by_marker[gene["genomad_marker"]].add(gene["contig_id"])

    def plurality_vote(votes) -> str | None:
        vote_counts = Counter(filter(None, votes))
        return min(
            vote_counts, key=lambda family: (-vote_counts[family], family), default=None
        )

    assignments = {}
    for votu in read_rows(data_dir, "dim_viral_taxonomy"):
        family = "".join((votu["predicted_taxonomy"] or "").split(";")[6:7])
        assignments[votu["contig_id"]] = (family, 0) if family else (None, None)
    for step in count(1):
        votes = {
            marker: plurality_vote(
                assignments[contig][0] for contig in contigs_by_marker[marker]
            )
            for marker in contigs_by_marker
        }
        unassigned = [contig for contig in assignments if not assignments[contig][0]]
        updates = {
            contig: plurality_vote(
                votes[marker] for marker in markers_by_contig[contig]
            )
            for contig in unassigned
        }
        if not any(updates.values()):
            break
        assignments |= {
            contig: (family, step) for contig, family in updates.items() if family
        }
    expected = [(contig, *assignments[contig]) for contig in sorted(assignments)]
    assert to_sorted_tuples(taxonomy_propagation(spark, data_dir)) == expected


def test_propagation_reaches_end_of_multi_hop_chain(spark, tmp_path):
    chain = {f"c{hop}": [f"m{hop}", f"m{hop + 1}"] for hop in range(8)}
    result_df = taxonomy_propagation(
        spark, write_marker_tables(tmp_path, chain, {"c0": "Alpha"})
    )
    assert to_sorted_tuples(result_df) == [
        (f"c{hop}", "Alpha", hop) for hop in range(8)
    ]


def test_ubiquitous_marker_does_not_merge_gene_sharing_clusters(spark, tmp_path):
    rng = np.random.default_rng(2)
    markers = {
        f"genus{genus}-{member}": [
            "everywhere",
            *(f"m{genus}-{marker}" for marker in rng.choice(8, 5, replace=False)),
        ]
        for genus in range(5)
        for member in range(8)
    }
    markers["genus0-3"].append("m1-0")
    markers |= {"stray1": ["everywhere"], "stray2": ["everywhere", "own"], "bare": []}
    clusters_df = gene_sharing_clusters(
        spark, write_marker_tables(tmp_path, markers, {})
    )
    assert to_sorted_tuples(clusters_df, "contig_id", "cluster", "cluster_size") == [
        (
            (contig, f"{contig[:6]}-0", 8)
            if contig.startswith("genus")
            else (contig, contig, 1)
        )
        for contig in sorted(markers)
    ]
