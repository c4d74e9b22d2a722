"""Unsupervised clustering and factorisation of samples. Cohort labels are not used for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode_outer,
    sqrt,
    struct,
    transform,
    transform_values,
)

from viromart.functions.annotations import taxon_or_unclassified
from viromart.operators.clustering import k_means
from viromart.operators.matrices import compute_nmf_factors
from viromart.operators.ordering import add_global_row_number
from viromart.plans.star import detections, hellinger_profiles, with_contig
from viromart.session import materialize
from viromart.sources.warehouse import Warehouse, open_warehouse


def virome_types(
    spark: SparkSession, location: str, types: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster samples into community types using k-means on family-level Hellinger profiles."""
    warehouse = open_warehouse(spark, location)
    votus = warehouse.taxonomy.select(
        "votu_id", taxon_or_unclassified("family").alias("family")
    )
    families = add_global_row_number(
        votus.select("family").distinct(), ["family"], "position", start=0
    )
    profiles = materialize(_family_profiles(warehouse, votus.join(families, "family")))
    assignments = k_means(profiles, families.count(), types, seed)
    return assignments.join(warehouse.samples, "sample_id").selectExpr(
        "sample_name", "cohort_type", "group AS virome_type", "squared_distance"
    )


def virome_signatures(
    spark: SparkSession, location: str, signatures: int = 6
) -> DataFrame:
    """Learn signatures of co-varying vOTUs and each sample's mixture of those signatures.

    Applies non-negative matrix factorisation (NMF) to the Hellinger profiles and numbers the
    components strongest first. Rows of ``kind`` 'votu' give a signature's composition, with weights
    summing to 1 over its vOTUs. Rows of ``kind`` 'sample' give a sample's mixture, with weights
    summing to 1 over its signatures. Zero weights are omitted.
    """
    warehouse = open_warehouse(spark, location)
    matrix_entries = hellinger_profiles(warehouse).toDF("row", "column", "value")
    sample_factors, votu_factors = compute_nmf_factors(matrix_entries, signatures)

    # Profiles are square roots of relative abundances, so square the factors to restore that scale.
    squared_factors = transform("vector", lambda value: value * value)
    total_weight = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
    compositions = with_contig(
        votu_factors.withColumnRenamed("column", "votu_id"), warehouse
    ).select(
        lit("votu").alias("kind"),
        col("contig_id").alias("name"),
        squared_factors.alias("weights"),
        lit(1.0).alias("total"),
    )
    mixtures = (
        warehouse.samples.join(
            sample_factors.withColumnRenamed("row", "sample_id"), "sample_id"
        )
        .withColumn("weights", squared_factors)
        .selectExpr("'sample' AS kind", "sample_name AS name", "weights")
        .withColumn("total", total_weight)
    )
    return (
        compositions.unionByName(mixtures)
        .select(
            "kind",
            "name",
            "total",
            posexplode_outer("weights").alias("index", "weight"),
        )
        .where(col("weight") > 0)
        .selectExpr(
            "index + 1 AS signature", "kind", "name", "weight / total AS weight"
        )
    )


def _family_profiles(warehouse: Warehouse, votus: DataFrame) -> DataFrame:
    """Build each sample's ``vector``, mapping family ``position`` to sqrt(detected RPKM share)."""
    profile = transform_values("rpkm", lambda _, rpkm: sqrt(rpkm / col("total")))
    entries = collect_list(struct("position", col("rpkm").cast("double")))
    return (
        detections(warehouse)
        .join(votus, "votu_id")
        .groupBy("sample_id", "position")
        .agg(F.sum("rpkm").alias("rpkm"))
        .groupBy("sample_id")
        .agg(
            map_from_entries(entries).alias("rpkm"),
            F.sum("rpkm").cast("double").alias("total"),
        )
        .select("sample_id", profile.alias("vector"))
    )
