"""Screens for vOTUs whose abundance may be a laboratory or read-mapping artefact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expm1, isnotnull

from viromart.functions.abundance import safe_divide
from viromart.operators.joins import lookup, with_group_aggregates
from viromart.plans.star import detections, with_contig
from viromart.sources.warehouse import open_warehouse


def uneven_coverage_screen(
    spark: SparkSession, location: str, min_ratio: float = 0.5
) -> DataFrame:
    """Compare each genome's observed breadth of coverage with the breadth expected from its depth.

    Randomly distributed reads cover 1 - exp(-depth) of a genome. A fact row whose observed/expected
    ratio is below ``min_ratio`` is uneven: its reads are concentrated in a few genes, which are
    usually shared with another organism.
    """
    warehouse = open_warehouse(spark, location)
    breadth_ratio = col("covered_fraction") / -expm1(-col("mean_depth"))
    per_votu = (
        warehouse.facts.where((col("mean_depth") > 0) & isnotnull("covered_fraction"))
        .groupBy("votu_id")
        .agg(
            count("*").alias("facts_checked"),
            count_if(breadth_ratio < min_ratio).alias("uneven_facts"),
            avg(breadth_ratio).alias("mean_breadth_ratio"),
        )
    )
    return with_contig(per_votu, warehouse).select(
        "contig_id", "facts_checked", "uneven_facts", "mean_breadth_ratio"
    )


def study_specific_votus(
    spark: SparkSession, location: str, min_carriers: int = 3, fold: float = 10
) -> DataFrame:
    """Find vOTUs that are at least ``fold`` times as prevalent in one study as in all other samples.

    This pattern is typical of reagent contaminants and carry-over between libraries.
    """
    warehouse = open_warehouse(spark, location)
    total_samples = warehouse.samples.agg(count("*")).scalar()
    study_sizes = warehouse.samples.groupBy("study_accession").agg(
        count("*").alias("study_samples")
    )
    per_study = (
        detections(warehouse)
        .join(warehouse.samples, "sample_id")
        .groupBy("votu_id", "study_accession")
        .agg(count("*").alias("carriers"))
    )
    with_totals = with_group_aggregates(
        per_study, ["votu_id"], F.sum("carriers").alias("all_carriers")
    )
    carriers = col("carriers")
    study_samples = col("study_samples")
    other_carriers = col("all_carriers") - carriers
    other_samples = total_samples - study_samples
    candidates = lookup(
        with_totals.where(carriers >= min_carriers), study_sizes, "study_accession"
    )
    is_enriched = fold * other_carriers.cast("double") * study_samples <= (
        carriers.cast("double") * other_samples
    )
    study_specific = candidates.where((other_samples > 0) & is_enriched)
    return with_contig(study_specific, warehouse).select(
        "contig_id",
        "study_accession",
        "carriers",
        safe_divide(carriers, study_samples).alias("prevalence"),
        safe_divide(other_carriers, other_samples).alias("prevalence_elsewhere"),
    )
