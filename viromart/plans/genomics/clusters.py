"""vOTU cluster membership, and merging of overlapping vOTUs from separate clustering runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode_outer, lit, size, struct

from viromart.functions.annotations import cluster_members
from viromart.operators.components import connected_components
from viromart.operators.joins import lookup, with_group_aggregates
from viromart.sources.warehouse import Warehouse, open_warehouse


def cluster_membership(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per vOTU and member sequence, with the count of vOTUs containing the member."""
    members = _explode_members(open_warehouse(spark, location))
    return lookup(members, _find_shared_members(members), "member_id", "left").select(
        "contig_id",
        "member_id",
        (col("contig_id") == col("member_id")).alias("is_representative"),
        "cluster_size",
        coalesce("votus", lit(1)).alias("votus_of_member"),
    )


def votu_cluster_merge(spark: SparkSession, location: str) -> DataFrame:
    """Group vOTUs transitively by shared members, with the longest contig as representative."""
    warehouse = open_warehouse(spark, location)
    members = _explode_members(warehouse)
    # Linking each vOTU to the member's lowest vOTU ID connects them without generating all pairs.
    edges = lookup(members, _find_shared_members(members), "member_id").select(
        "votu_id", "first_votu"
    )
    contig_components = (
        warehouse.taxonomy.join(warehouse.quality, "contig_id", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "votu_id"),
            "votu_id",
            "left",
        )
        .selectExpr(
            "contig_id", "virus_length_bp", "coalesce(component, votu_id) AS component"
        )
    )
    length = col("virus_length_bp").cast("bigint")
    longest_contig = F.min(struct(length.isNull(), -length, "contig_id"))["contig_id"]
    merged = with_group_aggregates(
        contig_components,
        ["component"],
        longest_contig.alias("representative"),
        count("*").alias("group_size"),
    )
    return merged.select("contig_id", "representative", "group_size")


def _explode_members(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.taxonomy.select(
            "votu_id", "contig_id", cluster_members().alias("members")
        )
        .withColumn("cluster_size", size("members").cast("bigint"))
        .withColumn("member_id", explode_outer("members"))
        .drop("members")
    )


def _find_shared_members(members: DataFrame) -> DataFrame:
    """Return the members that belong to more than one vOTU, typically a small set."""
    votu_counts = members.groupBy("member_id").agg(
        count("*").alias("votus"), F.min("votu_id").alias("first_votu")
    )
    return votu_counts.where(col("votus") > 1)
