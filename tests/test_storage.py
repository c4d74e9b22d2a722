"""Test snapshot commits, table constraints and jobs that modify stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import read_rows, to_sorted_tuples
from viromart.plans.maintenance.exports import abundance_matrix, star_export
from viromart.plans.maintenance.layout import cluster_tables
from viromart.plans.maintenance.repairs import gene_deduplication, tpm_refresh
from viromart.schema import TABLES
from viromart.sources.snapshots import ConcurrentUpdateError, Snapshot, publish_tables
from viromart.sources.warehouse import create_warehouse, open_warehouse


def test_only_first_concurrent_writer_commits(spark, tmp_path):
    base_snapshot = publish_tables(spark, str(tmp_path), {"numbers": spark.range(3)})
    first_txn = base_snapshot.draft()
    second_txn = base_snapshot.draft()
    first_txn.append("numbers", spark.range(1))
    second_txn.replace("numbers", spark.range(9))
    assert Snapshot.latest(spark, str(tmp_path)).read("numbers").count() == 3
    first_txn.publish()
    with pytest.raises(ConcurrentUpdateError):
        second_txn.publish()
    assert Snapshot.latest(spark, str(tmp_path)).read("numbers").count() == 4
    assert base_snapshot.read("numbers").count() == 3


def test_delete_rewrites_only_affected_files(spark, tmp_path):
    location = f"{tmp_path}/100% odd name"
    before = publish_tables(
        spark, location, {"numbers": spark.range(40, numPartitions=4)}
    )
    txn = before.draft()
    txn.delete("numbers", spark.range(12, 14))
    txn.publish()
    after = Snapshot.latest(spark, location)
    assert after.read("numbers").count() == 38
    assert to_sorted_tuples(before.read_unshared("numbers", after)) == list(
        zip(range(10, 20))
    )


def test_snapshot_is_readable_after_location_is_moved(spark, tmp_path):
    publish_tables(spark, f"{tmp_path}/old", {"numbers": spark.range(3)})
    (tmp_path / "old").rename(tmp_path / "new")
    assert Snapshot.latest(spark, f"{tmp_path}/new").read("numbers").count() == 3


def test_create_warehouse_fails_if_one_already_exists(spark, tmp_path, awkward):
    assert create_warehouse(spark, str(tmp_path)).facts.dtypes[-1] == (
        "tpm",
        "decimal(14,4)",
    )
    for existing_location in (str(tmp_path), awkward):
        with pytest.raises(FileExistsError):
            create_warehouse(spark, existing_location)


def test_clustering_partitions_tables_and_preserves_rows(spark, tmp_path, awkward):
    source = open_warehouse(spark, awkward)
    clustered = cluster_tables(source, str(tmp_path))
    for table in TABLES:
        after_df, before_df = (
            warehouse.snapshot.read(table.name) for warehouse in (clustered, source)
        )
        assert to_sorted_tuples(after_df) == to_sorted_tuples(before_df)
    for partition, expected_df in {
        "well_covered=true": source.facts.where("covered_fraction >= 0.75"),
        "tier=Complete": source.quality.where("checkv_quality = 'Complete'"),
    }.items():
        assert to_sorted_tuples(
            spark.read.parquet(str(next(tmp_path.rglob(partition))))
        ) == to_sorted_tuples(expected_df)


def test_repairs_are_persisted_and_idempotent(spark, tmp_path, awkward):
    location = str(tmp_path)
    source = open_warehouse(spark, awkward)
    retained_ids_df = gene_deduplication(spark, awkward, location).select("gene_id")
    assert gene_deduplication(spark, location).where("copies > 1").isEmpty()
    tpm_refresh(spark, location)
    assert tpm_refresh(spark, location).where("NOT old_tpm <=> new_tpm").isEmpty()
    repaired = open_warehouse(spark, location)
    assert to_sorted_tuples(repaired.genes) == to_sorted_tuples(
        source.genes.join(retained_ids_df, "gene_id")
    )
    assert to_sorted_tuples(repaired.facts.drop("tpm")) == to_sorted_tuples(
        source.facts.drop("tpm")
    )


def test_star_export_overwrites_previous_export(spark, tmp_path, awkward):
    star_export(spark, awkward, str(tmp_path))
    export_df = star_export(spark, awkward, str(tmp_path))
    assert export_df.count() == len(read_rows(awkward, "fact_votu_metrics"))
    assert {Path(file).parent.name for file in export_df.inputFiles()} == {
        "cohort=ND",
        "cohort=NT",
    }


def test_abundance_matrix_labels_include_empty_rows_and_columns(
    spark, tmp_path, awkward
):
    abundance_matrix(spark, awkward, str(tmp_path))
    snapshot = Snapshot.latest(spark, str(tmp_path))
    for label_table, index_column, dim_table, label_column in [
        ("row_labels", "row_index", "dim_viral_taxonomy", "contig_id"),
        ("column_labels", "column_index", "dim_samples", "sample_name"),
    ]:
        labels = sorted(row[label_column] for row in read_rows(awkward, dim_table))
        assert to_sorted_tuples(
            snapshot.read(label_table), index_column, label_column
        ) == list(enumerate(labels, start=1))
