"""Read mapping quality control and threshold selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    zeroifnull,
)

from viromart.functions.abundance import is_detection, safe_divide
from viromart.functions.annotations import is_high_confidence
from viromart.operators.ordering import exact_median
from viromart.operators.sampling import draw_without_replacement
from viromart.plans.star import detections, with_cohort
from viromart.sources.warehouse import open_warehouse

# Number of equal steps in the coverage threshold sweep from 0 to 1.
SWEEP_STEPS = 20

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's size.
QUANTILE_ACCURACY = 10_000


def sample_mapping_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the read mapping of each sample.

    Reports fact, detection and read counts, median depth, and the shares of reads mapped to
    high-confidence genomes and to proviruses.
    """
    warehouse = open_warehouse(spark, location)

    def sum_reads_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("raw_read_count"))))

    total_reads = F.sum("raw_read_count")
    mapping_stats = (
        warehouse.facts.join(warehouse.quality, "quality_id")
        .groupBy("sample_id")
        .agg(
            count("*").alias("fact_count"),
            count_if(is_detection()).alias("detections"),
            total_reads.alias("total_reads"),
            safe_divide(sum_reads_if(is_high_confidence()), total_reads).alias(
                "high_confidence_share"
            ),
            safe_divide(sum_reads_if(col("provirus")), total_reads).alias(
                "provirus_share"
            ),
        )
    )
    median_depths = exact_median(
        detections(warehouse), ["sample_id"], "mean_depth", "median_depth"
    )
    count_cols = ["fact_count", "detections", "total_reads"]
    share_cols = ["high_confidence_share", "provirus_share"]
    return (
        warehouse.samples.join(mapping_stats, "sample_id", "left")
        .join(median_depths, "sample_id", "left")
        .fillna(0, count_cols)
        .select("sample_name", "cohort_type", *count_cols, "median_depth", *share_cols)
    )


def coverage_threshold_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Count each cohort's facts, vOTUs, samples and reads at every coverage threshold from 0 to 1.

    A fact, vOTU or sample that passes a threshold also passes all lower ones. Each is therefore
    counted once, at its highest step, followed by a cumulative sum in descending step order.
    """
    warehouse = open_warehouse(spark, location)
    count_cols = ["fact_count", "votu_count", "sample_count", "total_reads"]
    step = least(
        floor(col("covered_fraction") * SWEEP_STEPS).cast("int"), lit(SWEEP_STEPS)
    )
    grouping_keys = ["fact_step", "votu_id", "sample_id"]
    max_step_counts = (
        with_cohort(detections(warehouse, min_coverage=0), warehouse)
        .withColumns({"step": step, "fact_step": step})
        .groupingSets(
            [["cohort_type", key] for key in grouping_keys],
            "cohort_type",
            *grouping_keys,
        )
        .agg(
            F.max("step").alias("step"),
            count("*").alias("facts"),
            F.sum("raw_read_count").alias("reads"),
        )
        .selectExpr(
            "cohort_type",
            "step",
            "nvl2(fact_step, facts, 0) AS fact_count",
            "nvl2(votu_id, 1, 0) AS votu_count",
            "nvl2(sample_id, 1, 0) AS sample_count",
            "nvl2(fact_step, reads, 0) AS total_reads",
        )
    )
    all_steps = explode(sequence(lit(0), lit(SWEEP_STEPS))).alias("step")
    grid = warehouse.samples.select("cohort_type").distinct().select("*", all_steps)
    cumulative_window = Window.partitionBy("cohort_type").orderBy(desc("step"))
    return (
        max_step_counts.unionByName(grid, allowMissingColumns=True)
        .groupBy("cohort_type", "step")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .select(
            "cohort_type",
            (col("step") / SWEEP_STEPS).cast("decimal(3,2)").alias("min_coverage"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in count_cols),
        )
    )


def approx_rpkm_quantiles(
    spark: SparkSession,
    location: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of detected RPKM per cohort and quality tier using mergeable sketches."""
    warehouse = open_warehouse(spark, location)
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx("rpkm", fractions, QUANTILE_ACCURACY)
    exploded_quantiles = inline(arrays_zip(lit(list(percents)), "quantiles"))
    return (
        with_cohort(detections(warehouse), warehouse)
        .join(warehouse.quality, "quality_id")
        .groupBy("cohort_type", "checkv_quality")
        .agg(count("*").alias("detections"), quantiles.alias("quantiles"))
        .select("*", exploded_quantiles.alias("quantile_pct", "approx_rpkm"))
        .select(
            "cohort_type", "checkv_quality", "quantile_pct", "detections", "approx_rpkm"
        )
    )


def rarefy_read_counts(
    spark: SparkSession, location: str, depth: int = 10_000, seed: int = 0
) -> DataFrame:
    """Subsample each sample to ``depth`` reads, without replacement, to make richness comparable.

    Uses all facts with reads, regardless of coverage. Samples below ``depth`` reads are dropped.
    """
    facts = open_warehouse(spark, location).facts.where(col("raw_read_count") > 0)
    rarefied = draw_without_replacement(
        facts, "sample_id", "votu_id", "raw_read_count", depth, seed
    )
    return rarefied.select(
        "sample_id",
        "votu_id",
        "raw_read_count",
        col("drawn").cast("int").alias("rarefied_count"),
    )
