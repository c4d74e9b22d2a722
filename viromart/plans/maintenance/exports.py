"""Exports for downstream analysis. Rerunning an export with the same ``output`` overwrites it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viromart.functions.abundance import to_percent
from viromart.operators.ordering import add_global_row_number
from viromart.plans.star import detections
from viromart.session import run_concurrently, new_output_path
from viromart.sources.snapshots import TableLayout, Snapshot
from viromart.sources.warehouse import open_warehouse


def star_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export all facts joined to their sample, taxonomy and quality rows, partitioned by cohort."""
    warehouse = open_warehouse(spark, location)
    denormalized = (
        warehouse.facts.join(warehouse.quality.drop("contig_id"), "quality_id")
        .join(warehouse.samples, "sample_id")
        .join(warehouse.taxonomy, "votu_id")
        .select(
            "metric_id",
            "sample_name",
            "cohort_type",
            "study_accession",
            "contig_id",
            "predicted_taxonomy",
            "host_type",
            "checkv_quality",
            "completeness",
            "provirus",
            "raw_read_count",
            "rpkm",
            "tpm",
            to_percent("covered_fraction").alias("coverage_pct"),
        )
    )
    draft = Snapshot.latest(spark, output or new_output_path(spark, "star")).draft()
    draft.replace("star", denormalized, TableLayout(folders={"cohort": "cohort_type"}))
    return draft.publish().read("star")


def abundance_matrix(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the sparse vOTU-by-sample matrix of detected RPKM, and return its labelled entries.

    The ``row_labels`` and ``column_labels`` tables index all contigs and samples in name order, and
    ``cells`` holds the non-zero values in coordinate (COO) format.
    """
    warehouse = open_warehouse(spark, location)
    draft = Snapshot.latest(spark, output or new_output_path(spark, "matrix")).draft()
    votus = warehouse.taxonomy.select("contig_id", "votu_id")
    samples = warehouse.samples.select("sample_name", "cohort_type", "sample_id")

    def write_labels(axis: str, labels: DataFrame, sort_col: str) -> None:
        draft.replace(
            f"{axis}_labels", add_global_row_number(labels, [sort_col], f"{axis}_index")
        )

    run_concurrently(
        spark,
        lambda: write_labels("row", votus, "contig_id"),
        lambda: write_labels("column", samples, "sample_name"),
    )
    cells = (
        detections(warehouse)
        .join(draft.read("column_labels"), "sample_id")
        .join(draft.read("row_labels"), "votu_id")
        .select("row_index", "column_index", "contig_id", "sample_name", "rpkm")
    )
    draft.replace("cells", cells)
    return draft.publish().read("cells")
