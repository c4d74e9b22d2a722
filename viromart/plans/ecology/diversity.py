"""Alpha and beta diversity, accumulation curves, richness estimation and ordination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    log,
    struct,
    try_divide,
    when,
)

from viromart.functions.abundance import safe_divide
from viromart.operators.matrices import compute_pca_scores
from viromart.operators.ordering import count_before, sum_before, with_running
from viromart.operators.pairs import pairwise_overlap, join_pair_members
from viromart.plans.star import detections, hellinger_profiles
from viromart.sources.warehouse import open_warehouse


def sample_alpha_diversity(spark: SparkSession, location: str) -> DataFrame:
    """Compute richness, Shannon and inverse Simpson diversity, and evenness for each sample.

    The indices are expressed as sums so that a single aggregation computes all of them.
    """
    warehouse = open_warehouse(spark, location)
    rpkm = col("rpkm").cast("double")
    richness = count("*")
    total = F.sum("rpkm").cast("double")
    shannon = when(
        richness > 1, log(total) - F.sum(rpkm * log(rpkm)) / total
    ).otherwise(0.0)
    indices = (
        detections(warehouse)
        .groupBy("sample_id")
        .agg(
            richness.alias("richness"),
            shannon.alias("shannon"),
            (total * total / F.sum(rpkm * rpkm)).alias("inverse_simpson"),
            try_divide(shannon, log(richness)).alias("evenness"),
        )
    )
    return (
        warehouse.samples.join(indices, "sample_id", "left")
        .select(
            "sample_name",
            "cohort_type",
            "richness",
            "shannon",
            "inverse_simpson",
            "evenness",
        )
        .fillna(0, ["richness"])
    )


def sample_beta_diversity(spark: SparkSession, location: str) -> DataFrame:
    """Compute pairwise Jaccard and Bray-Curtis distances per study, for samples with detections."""
    warehouse = open_warehouse(spark, location)
    samples = warehouse.samples.where(isnotnull("study_accession"))
    matrix_entries = (
        detections(warehouse)
        .join(samples, "sample_id")
        .select("study_accession", "sample_id", "votu_id", "rpkm")
        .toDF("matrix", "member", "item", "amount")
    )
    sample_totals = (
        detections(warehouse)
        .groupBy("sample_id")
        .agg(count("*").alias("votus"), F.sum("rpkm").alias("rpkm"))
        .join(samples, "sample_id")
        .select(
            "sample_id",
            "sample_name",
            "study_accession",
            "cohort_type",
            "votus",
            "rpkm",
        )
    )

    intersection_size = col("shared_items")
    pair_rpkm = col("a.rpkm") + col("b.rpkm")
    union_size = col("a.votus") + col("b.votus") - intersection_size
    return join_pair_members(
        pairwise_overlap(matrix_entries), sample_totals, "sample_id"
    ).select(
        col("a.sample_name").alias("sample_a"),
        col("b.sample_name").alias("sample_b"),
        "a.study_accession",
        (col("a.cohort_type") == col("b.cohort_type")).alias("same_cohort"),
        intersection_size.alias("shared_votus"),
        safe_divide(union_size - intersection_size, union_size).alias(
            "jaccard_distance"
        ),
        safe_divide(pair_rpkm - 2 * col("shared_amount"), pair_rpkm).alias(
            "bray_curtis"
        ),
    )


def votu_accumulation_curve(spark: SparkSession, location: str) -> DataFrame:
    """Count the new and cumulative vOTUs at each sample of a cohort, in load order."""
    warehouse = open_warehouse(spark, location)
    load_order = struct(
        isnull("created_at").alias("undated"), "created_at", "sample_id"
    )
    new_votu_counts = (
        detections(warehouse)
        .join(warehouse.samples, "sample_id")
        .groupBy("cohort_type", "votu_id")
        .agg(F.min(load_order)["sample_id"].alias("sample_id"))
        .groupBy("sample_id")
        .agg(count("*").alias("new_votus"))
    )
    samples = warehouse.samples.select(
        "sample_id", "sample_name", "cohort_type", "created_at"
    )
    curve = with_running(
        samples.join(new_votu_counts, "sample_id", "left").fillna(0, ["new_votus"]),
        ["cohort_type"],
        [asc_nulls_last("created_at"), "sample_id"],
        earlier_samples=count_before(),
        earlier_votus=sum_before("new_votus"),
    )
    return curve.selectExpr(
        "sample_name",
        "cohort_type",
        "earlier_samples + 1 AS sample_no",
        "new_votus",
        "earlier_votus + new_votus AS total_votus",
    )


def study_richness_estimate(spark: SparkSession, location: str) -> DataFrame:
    """Estimate asymptotic vOTU richness per study and cohort with bias-corrected Chao2.

    Many vOTUs detected in one sample (``uniques``) and few in two (``duplicates``) indicate that
    many remain unobserved. Samples with a null study are grouped as one additional study.
    """
    warehouse = open_warehouse(spark, location)
    samples = warehouse.samples.withColumn(
        "arm", struct("study_accession", "cohort_type")
    )
    incidence = (
        detections(warehouse)
        .join(samples, "sample_id")
        .groupBy("arm", "votu_id")
        .count()
        .groupBy("arm")
        .agg(
            count("*").alias("observed_votus"),
            count_if(col("count") == 1).alias("uniques"),
            count_if(col("count") == 2).alias("duplicates"),
        )
    )
    arm_sizes = samples.groupBy("arm").agg(count("*").alias("sample_count"))
    unobserved_votus = expr(
        "(1 - 1 / sample_count) * uniques * (uniques - 1) / (2 * (duplicates + 1))"
    )
    return (
        arm_sizes.join(incidence, "arm", "left")
        .fillna(0)
        .select("arm.*", "sample_count", "observed_votus", "uniques", "duplicates")
        .withColumn("estimated_votus", col("observed_votus") + unobserved_votus)
    )


def sample_ordination(spark: SparkSession, location: str) -> DataFrame:
    """Project each sample onto the first two principal components of the Hellinger profiles."""
    warehouse = open_warehouse(spark, location)
    matrix_entries = hellinger_profiles(warehouse).toDF("row", "column", "value")
    scores = compute_pca_scores(matrix_entries, components=2).withColumnRenamed(
        "row", "sample_id"
    )
    return warehouse.samples.join(scores, "sample_id").selectExpr(
        "sample_name", "cohort_type", "scores[0] AS pc1", "scores[1] AS pc2"
    )
