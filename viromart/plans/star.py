"""Common views over the star schema, shared across jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, least, sqrt, to_json

from viromart.functions.abundance import (
    MIN_COVERAGE,
    is_case,
    is_control,
    is_detection,
    safe_divide,
)
from viromart.operators.bitsets import count_distinct_per_label
from viromart.operators.joins import with_group_aggregates
from viromart.schema import FACTS
from viromart.sources.warehouse import COVERAGE_FOLDER, Warehouse


def detections(
    warehouse: Warehouse, min_coverage: Decimal | float = MIN_COVERAGE
) -> DataFrame:
    """Return the fact rows in which a vOTU meets the detection threshold in a sample."""
    partitions = (
        ["true"] if Decimal(str(min_coverage)) >= MIN_COVERAGE else ["true", "false"]
    )
    facts = warehouse.snapshot.read_folders(FACTS.name, COVERAGE_FOLDER, partitions)
    return facts.where(is_detection(min_coverage))


def with_cohort(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``cohort_type`` of each row's sample."""
    return facts.join(warehouse.samples.select("sample_id", "cohort_type"), "sample_id")


def with_contig(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``contig_id`` of each row's vOTU."""
    return df.join(warehouse.taxonomy.select("votu_id", "contig_id"), "votu_id")


def count_carriers_by_label(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return ``sample_count`` per cohort and label: samples with a detected vOTU of that label."""
    detected = with_cohort(detections(warehouse), warehouse)
    return count_distinct_per_label(
        detected,
        labels,
        "cohort_type",
        holder="sample_id",
        item="votu_id",
        name="sample_count",
    )


def cohort_abundances(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``carriers`` and their total ``rpkm`` per cohort and vOTU."""
    detected = with_cohort(detections(warehouse), warehouse)
    return detected.groupBy("cohort_type", "votu_id").agg(
        count("*").alias("carriers"), F.sum("rpkm").alias("rpkm")
    )


def cohort_sizes(warehouse: Warehouse) -> tuple[int, int]:
    """Return the case and control sample counts, including samples with no fact rows."""
    return tuple(
        warehouse.samples.agg(count_if(is_case()), count_if(is_control())).first()
    )


def filter_mixed_strata(
    samples: DataFrame, *columns: str, min_per_cohort: int = 1
) -> DataFrame:
    """Stratify by ``columns`` and keep strata with at least ``min_per_cohort`` samples per cohort.

    Adds ``stratum``, ``stratum_cases`` and ``stratum_controls``. Grouping is null-safe.
    """
    with_counts = with_group_aggregates(
        samples.withColumn("stratum", to_json(array(*columns))),
        ["stratum"],
        count_if(is_case()).alias("stratum_cases"),
        count_if(is_control()).alias("stratum_controls"),
    )
    return with_counts.where(
        least("stratum_cases", "stratum_controls") >= min_per_cohort
    )


def hellinger_profiles(warehouse: Warehouse) -> DataFrame:
    """Compute each detection's ``weight``: the square root of its share of detected sample RPKM.

    Each profile has unit L2 norm, and Euclidean distances between profiles are well suited to
    sparse compositional data.
    """
    detected = detections(warehouse).select("sample_id", "votu_id", "rpkm")
    with_totals = with_group_aggregates(
        detected, ["sample_id"], F.sum("rpkm").alias("sample_rpkm")
    )
    weight = sqrt(safe_divide("rpkm", "sample_rpkm"))
    return with_totals.select("sample_id", "votu_id", weight.alias("weight"))


def contig_markers(warehouse: Warehouse) -> DataFrame:
    """Return the distinct protein families of each contig as ``contig_id`` and ``marker``."""
    markers = warehouse.genes.select("contig_id", col("genomad_marker").alias("marker"))
    return markers.where(col("marker").isNotNull()).distinct()
