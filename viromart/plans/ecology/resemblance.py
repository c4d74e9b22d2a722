"""vOTU co-occurrence and near-duplicate sample detection."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sqrt, try_divide

from viromart.operators.pairs import pairwise_overlap, join_pair_members
from viromart.operators.similarity import jaccard_similarity_join
from viromart.plans.star import detections, with_contig
from viromart.session import materialize
from viromart.sources.warehouse import open_warehouse


def votu_cooccurrence(
    spark: SparkSession, location: str, min_prevalence: float = 0.05
) -> DataFrame:
    """Compute the Jaccard index and phi coefficient of each prevalent vOTU pair over all samples.

    There are at most (mean detections per sample) / ``min_prevalence`` prevalent vOTUs, so the
    matrix does not grow with the number of samples.
    """
    warehouse = open_warehouse(spark, location)
    n = warehouse.samples.count()
    carrier_counts = (
        detections(warehouse).groupBy("votu_id").agg(count("*").alias("samples"))
    )
    is_prevalent = col("samples") >= math.ceil(n * Fraction(str(min_prevalence)))
    prevalent_votus = materialize(
        with_contig(carrier_counts.where(is_prevalent), warehouse).select(
            "votu_id", "contig_id", "samples"
        )
    )
    matrix_entries = (
        detections(warehouse)
        .join(prevalent_votus, "votu_id", "left_semi")
        .selectExpr(
            "0 AS matrix", "votu_id AS member", "sample_id AS item", "0 AS amount"
        )
    )
    n_a, n_b, n_both = (
        col(name).cast("double") for name in ("a.samples", "b.samples", "shared_items")
    )
    return join_pair_members(
        pairwise_overlap(matrix_entries), prevalent_votus, "votu_id"
    ).select(
        col("a.contig_id").alias("contig_a"),
        col("b.contig_id").alias("contig_b"),
        col("a.samples").alias("samples_a"),
        col("b.samples").alias("samples_b"),
        col("shared_items").alias("samples_both"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        try_divide(
            n * n_both - n_a * n_b, sqrt(n_a * n_b * (n - n_a) * (n - n_b))
        ).alias("phi"),
    )


def duplicate_samples(
    spark: SparkSession,
    location: str,
    min_jaccard: float = 0.8,
    min_detections: int = 10,
) -> DataFrame:
    """Find all sample pairs with near-identical vOTUs: possible resequencing, swaps or contamination."""
    warehouse = open_warehouse(spark, location)
    sample_votus = detections(warehouse).selectExpr(
        "sample_id AS member", "votu_id AS item"
    )
    pairs = jaccard_similarity_join(sample_votus, min_jaccard, min_detections)
    samples = warehouse.samples.select("sample_id", "sample_name", "cohort_type")
    return join_pair_members(pairs, samples, "sample_id").selectExpr(
        "a.sample_name AS sample_a",
        "b.sample_name AS sample_b",
        "shared_items AS shared_votus",
        "jaccard",
        "a.cohort_type = b.cohort_type AS same_cohort",
    )
