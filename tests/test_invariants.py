"""Test job invariants that hold for any input, without a reference implementation."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import SCHEMAS, Rows, read_rows, to_sorted_tuples, write_tables
from viromart.plans.ecology.composition import taxon_abundance_rollup
from viromart.plans.ecology.diversity import votu_accumulation_curve
from viromart.plans.ecology.mapping import (
    approx_rpkm_quantiles,
    coverage_threshold_sweep,
)
from viromart.plans.genomics.clusters import cluster_membership, votu_cluster_merge
from viromart.plans.genomics.gene_functions import resistance_gene_burden
from viromart.plans.genomics.structure import gene_neighbor_pairs
from viromart.plans.ingest.previews import assign_keys, load_dry_run, load_report
from viromart.plans.maintenance.repairs import tpm_refresh
from viromart.schema import FACTS, GENES, SAMPLES, TAXONOMY


def copy_tables_with_overrides(source: str, target: Path, **overrides: Rows) -> str:
    return write_tables(
        target, **{name: read_rows(source, name) for name in SCHEMAS} | overrides
    )


def test_new_ids_are_contiguous_after_existing_ids(spark, small):
    existing_ids = {
        row["contig_id"]: row["votu_id"] for row in read_rows(small, TAXONOMY.name)
    }
    keys = assign_keys(spark, small).collect()
    assert {
        row.contig_id: row.votu_id for row in keys if not row.is_new
    } == existing_ids
    offsets = sorted(
        row.votu_id - max(existing_ids.values()) for row in keys if row.is_new
    )
    assert offsets and offsets == list(range(1, len(offsets) + 1))


def test_every_votu_has_one_representative(spark, small):
    representatives_df = cluster_membership(spark, small).where("is_representative")
    expected = sorted((row["contig_id"],) for row in read_rows(small, TAXONOMY.name))
    assert to_sorted_tuples(representatives_df, "contig_id") == expected


def test_cluster_merge_ignores_member_order_and_duplicates(spark, small, tmp_path):
    votus = [
        row
        | {
            "cluster_members": ",".join(
                2 * (row["cluster_members"] or "").split(",")[::-1]
            )
        }
        for row in read_rows(small, TAXONOMY.name)
    ]
    merged = to_sorted_tuples(
        votu_cluster_merge(
            spark, copy_tables_with_overrides(small, tmp_path, dim_viral_taxonomy=votus)
        )
    )
    assert merged == to_sorted_tuples(votu_cluster_merge(spark, small))
    assert any(size > 1 for _, _, size in merged)


def test_sweep_metrics_are_non_increasing_in_coverage_threshold(spark, small):
    sweep = (
        coverage_threshold_sweep(spark, small).toPandas().sort_values("min_coverage")
    )
    deltas = sweep.drop(columns="min_coverage").groupby("cohort_type").diff().dropna()
    assert (deltas <= 0).all(axis=None) and (deltas < 0).any(axis=None)


def test_rpkm_shares_sum_to_one_per_taxon_rank(spark, small):
    shares = taxon_abundance_rollup(spark, small).toPandas()
    totals = shares.groupby(["cohort_type", "taxon_rank"])["rpkm_share"].sum()
    assert totals.tolist() == pytest.approx([1] * 12)


def test_accumulation_curve_is_cumulative_sum_of_new_votus(spark, small):
    curve = votu_accumulation_curve(spark, small).toPandas().sort_values("sample_no")
    running_total = curve.groupby("cohort_type")["new_votus"].cumsum()
    assert (
        running_total.tolist() == curve["total_votus"].tolist()
        and running_total.max() > 0
    )


def test_refreshed_tpm_sums_to_one_million_per_sample(spark, small):
    facts = tpm_refresh(spark, small).where("new_tpm > 0").toPandas()
    totals = facts.astype({"new_tpm": float}).groupby("sample_id")["new_tpm"].sum()
    assert len(totals) and totals.tolist() == pytest.approx(
        [1e6] * len(totals), abs=0.05
    )


def test_run_metric_count_equals_sum_of_sample_counts(spark, awkward):
    report = load_report(spark, awkward).toPandas()
    counts = report.pivot_table("row_count", "run_id", "measure", "sum", fill_value=0)
    assert (
        counts["metrics"].sum()
        and (counts["sample_metrics"] == counts["metrics"]).all()
    )


@pytest.mark.parametrize("job", [gene_neighbor_pairs, resistance_gene_burden])
def test_gene_jobs_ignore_reversed_order_and_duplicates(spark, medium, tmp_path, job):
    genes = [
        row
        | {
            "gene_id": row["gene_id"] + id_offset,
            "gene_number": gene_number and -gene_number,
        }
        for row in read_rows(medium, GENES.name)
        for gene_number in [row["gene_number"]]
        for id_offset in (0, 10**12)
    ]
    modified_path = copy_tables_with_overrides(
        medium, tmp_path, dim_gene_annotations=genes
    )
    assert (
        to_sorted_tuples(job(spark, modified_path))
        == to_sorted_tuples(job(spark, medium))
        != []
    )


def test_key_assignment_ignores_row_order_and_duplicates(spark, small, tmp_path):
    rows = read_rows(small, "raw_votu_summary")
    duplicates = [row | {"line_no": row["line_no"] + 10**6} for row in rows]
    modified_path = copy_tables_with_overrides(
        small, tmp_path, raw_votu_summary=(rows + duplicates)[::-1]
    )
    columns = ("contig_id", "votu_id", "is_new")
    expected = to_sorted_tuples(assign_keys(spark, small), *columns)
    assert to_sorted_tuples(assign_keys(spark, modified_path), *columns) == expected


def test_dry_run_is_independent_of_other_runs_and_existing_tables(
    spark, small, tmp_path
):
    all_runs = load_dry_run(spark, small).collect()
    last_run = max(all_runs, key=lambda row: row.run_id)
    last_run_tables = {
        name: [
            row for row in read_rows(small, name) if row["run_id"] == last_run.run_id
        ]
        for name in ("raw_manifest", "raw_votu_summary", "raw_coverage", "raw_genes")
    }
    assert len(all_runs) > 1
    assert load_dry_run(spark, write_tables(tmp_path, **last_run_tables)).collect() == [
        last_run
    ]


def test_accumulation_curve_is_independent_of_other_cohort(spark, small, tmp_path):
    cases = [
        row for row in read_rows(small, SAMPLES.name) if row["cohort_type"] == "ND"
    ]
    case_ids = {row["sample_id"] for row in cases}
    facts = [
        row for row in read_rows(small, FACTS.name) if row["sample_id"] in case_ids
    ]
    cases_path = copy_tables_with_overrides(
        small, tmp_path, dim_samples=cases, fact_votu_metrics=facts
    )
    expected = to_sorted_tuples(
        votu_accumulation_curve(spark, small).where("cohort_type = 'ND'")
    )
    assert (
        to_sorted_tuples(votu_accumulation_curve(spark, cases_path)) == expected != []
    )


def test_rpkm_quantiles_are_non_decreasing(spark, small):
    quantiles = (
        approx_rpkm_quantiles(spark, small).toPandas().astype({"approx_rpkm": float})
    )
    group_columns = list(quantiles.columns.drop(["quantile_pct", "approx_rpkm"]))
    sorted_groups = quantiles.sort_values("quantile_pct").groupby(
        group_columns, dropna=False
    )
    deltas = sorted_groups["approx_rpkm"].diff().dropna()
    assert (deltas >= 0).all() and (deltas > 0).any()
