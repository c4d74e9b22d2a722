"""vOTU similarity, classification and clustering based on shared marker genes.

The network is stored as a bipartite vOTU-to-marker graph. A very common marker then needs one edge
per carrier, whereas a vOTU-to-vOTU graph would need one per pair of carriers.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    lit,
    log1p,
    struct,
    xxhash64,
    zeroifnull,
)

from viromart.functions.annotations import taxon
from viromart.operators.joins import lookup, union_all, with_group_aggregates
from viromart.operators.ordering import add_global_row_number
from viromart.operators.similarity import jaccard_similarity_join
from viromart.plans.star import contig_markers
from viromart.session import materialize, release
from viromart.sources.warehouse import open_warehouse


def similar_votus(
    spark: SparkSession, location: str, min_jaccard: float = 0.5, min_markers: int = 5
) -> DataFrame:
    """Find all contig pairs with similar marker sets: close relatives or redundant entries."""
    markers = materialize(
        contig_markers(open_warehouse(spark, location)).toDF("member", "item")
    )
    pairs = jaccard_similarity_join(markers, min_jaccard, min_markers)
    return pairs.toDF("contig_a", "contig_b", "shared_markers", "jaccard")


def taxonomy_propagation(spark: SparkSession, location: str) -> DataFrame:
    """Assign families to unclassified vOTUs by plurality vote of their markers, until convergence.

    A marker votes for the most frequent family among its carriers. Once it has voted, all of its
    carriers have a family, so each iteration needs only the frontier: the vOTUs assigned in the
    previous iteration.
    """
    warehouse = open_warehouse(spark, location)
    classified = warehouse.taxonomy.select(
        "contig_id", taxon("family").alias("family")
    ).dropna()
    frontier = classified
    remaining_edges = materialize(contig_markers(warehouse))
    assignments = []
    for iteration in count():
        assignments.append(frontier.withColumn("assigned_round", lit(iteration)))
        votes = _weighted_mode(
            remaining_edges.join(frontier, "contig_id"), "marker", "family"
        )
        previous_edges = remaining_edges
        remaining_edges = materialize(
            remaining_edges.join(frontier, "contig_id", "anti")
        )
        frontier = materialize(
            _weighted_mode(
                lookup(remaining_edges, votes, "marker"), "contig_id", "family"
            )
        )
        release(previous_edges)
        if frontier.isEmpty():
            contigs = warehouse.taxonomy.select("contig_id")
            return contigs.join(union_all(assignments), "contig_id", "left")


def gene_sharing_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group vOTUs into genus-like clusters by label propagation through their markers.

    Each marker takes the most frequent label among its carriers, and each vOTU takes the weighted
    mode of its markers' labels, with rare markers weighted higher. A marker is *typical* of a
    cluster that contains more than half of its carriers. A vOTU with no typical marker of its
    cluster stays a singleton, so a ubiquitous gene cannot form a cluster. Each cluster is
    identified by its lowest contig ID.
    """
    warehouse = open_warehouse(spark, location)
    markers = materialize(
        contig_markers(warehouse).withColumn("marker", xxhash64("marker"))
    )
    # Ties go to the lowest label, so this order assigns fragments to the genomes with most markers.
    marker_count_desc = [desc("count"), "contig_id"]
    nodes = add_global_row_number(
        markers.groupBy("contig_id").count(), marker_count_desc, "node"
    ).drop("count")
    carrier_counts = (
        markers.groupBy("marker")
        .agg(F.count("*").alias("carriers"))
        .where("carriers > 1")
    )
    # Integer weights keep sums, and therefore ties, independent of summation order.
    idf_weight = ceil(1000 * log1p(nodes.count() / col("carriers")))
    shared_markers = lookup(markers.join(nodes, "contig_id"), carrier_counts, "marker")
    edges = materialize(
        shared_markers.select("node", "marker", "carriers", idf_weight.alias("weight"))
    )

    labelled_edges = edges.join(_propagate_labels(edges), "node")
    typical_markers = (
        labelled_edges.groupBy("marker", "label", "carriers")
        .count()
        .where("2 * count > carriers")
    )
    members = materialize(
        lookup(labelled_edges, typical_markers, ["marker", "label"], "left_semi")
        .groupBy("node", "label")
        .agg(F.count("*").alias("typical_markers"))
        .join(nodes, "node")
    )
    clusters = with_group_aggregates(
        members,
        ["label"],
        F.min("contig_id").alias("cluster"),
        F.count("*").alias("cluster_size"),
    )
    return warehouse.taxonomy.join(clusters, "contig_id", "left").select(
        "contig_id",
        coalesce("cluster", "contig_id").alias("cluster"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        zeroifnull("typical_markers").alias("typical_markers"),
        taxon("family").alias("family"),
    )


def _weighted_mode(
    df: DataFrame, group_col: str, value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return the value with the highest total weight per group. Ties go to the lowest value."""
    negated_weights = df.groupBy(group_col, value_col).agg(
        (-F.sum(lit(weight))).alias("against")
    )
    return negated_weights.groupBy(group_col).agg(
        F.min(struct("against", value_col))[value_col].alias(value_col)
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Run label propagation to convergence and return each node's final ``label``.

    Node and marker labels are updated alternately. An update can only increase the total weight of
    edges whose endpoints share a label or, on a tie, lower a label, so the labels cannot oscillate.
    """
    labels = edges.selectExpr("node", "node AS label").distinct()
    marker_labels = edges.groupBy("marker").agg(F.min("node").alias("label"))
    while True:
        votes = lookup(edges, marker_labels, "marker")
        previous_labels = labels
        labels = materialize(_weighted_mode(votes, "node", "label", col("weight")))
        has_converged = labels.join(
            previous_labels, ["node", "label"], "left_anti"
        ).isEmpty()
        release(previous_labels)
        if has_converged:
            return labels
        marker_labels = _weighted_mode(edges.join(labels, "node"), "marker", "label")
