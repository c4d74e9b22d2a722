"""Test that table clustering enables data skipping and is preserved by later writes."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.example_run import build_example_run, write_run
from tests.support import settings
from viromart.plans.ingest.loader import load_runs
from viromart.plans.maintenance.layout import cluster_tables
from viromart.plans.maintenance.repairs import tpm_refresh
from viromart.schema import FACTS, QUALITY
from viromart.sources.warehouse import (
    COVERAGE_FOLDER,
    TIER_FOLDER,
    Warehouse,
    open_warehouse,
)

MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "48",
}


def mean_file_scan_fraction(df, column: str) -> float:
    """Return the mean fraction of files a point lookup on `column` scans after min/max pruning."""
    values = (
        df.select(col("_metadata.file_path").alias("file"), column).dropna().toPandas()
    )
    file_ranges = values.groupby("file")[column].agg(["min", "max"]).to_numpy()
    lookup_keys = values[column].unique()[:, None]
    return (
        (file_ranges[:, 0] <= lookup_keys) & (lookup_keys <= file_ranges[:, 1])
    ).mean()


def assert_lookups_skip_files(warehouse: Warehouse) -> None:
    assert mean_file_scan_fraction(warehouse.facts, "sample_id") < 0.4
    assert mean_file_scan_fraction(warehouse.facts, "votu_id") < 0.4
    assert mean_file_scan_fraction(warehouse.genes, "contig_id") < 0.1
    assert mean_file_scan_fraction(warehouse.taxonomy, "predicted_taxonomy") < 0.1
    for table, partition_column, value, condition in [
        (QUALITY, TIER_FOLDER, "Complete", "checkv_quality = 'Complete'"),
        (FACTS, COVERAGE_FOLDER, "true", "covered_fraction >= 0.75"),
    ]:
        expected_df = warehouse.snapshot.read(table.name).where(condition)
        pruned_df = warehouse.snapshot.read_folders(
            table.name, partition_column, [value]
        )
        assert pruned_df.count() == expected_df.count()


def test_clustering_is_preserved_after_load_and_repair(spark, medium, tmp_path):
    location = f"{tmp_path}/warehouse"
    with settings(spark, MANY_FILES_CONF):
        cluster_tables(open_warehouse(spark, medium), location)
    assert_lookups_skip_files(open_warehouse(spark, location))

    write_run(tmp_path / "runs" / "1", build_example_run())
    load_runs(spark, f"{tmp_path}/runs", location)
    with settings(spark, MANY_FILES_CONF):
        tpm_refresh(spark, location)
    assert_lookups_skip_files(open_warehouse(spark, location))
