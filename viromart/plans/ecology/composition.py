"""Virome composition by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
)

from viromart.functions.abundance import safe_divide
from viromart.functions.annotations import taxa_by_rank, taxon_or_unclassified
from viromart.operators.joins import lookup
from viromart.plans.star import (
    count_carriers_by_label,
    cohort_abundances,
    detections,
    with_contig,
)
from viromart.session import materialize, new_output_path
from viromart.sources.snapshots import publish_tables
from viromart.sources.warehouse import open_warehouse

# 2 ** 14 registers per HyperLogLog sketch: at most 16 KiB each, with a standard error below 1%.
SKETCH_PRECISION = 14


def taxon_abundance_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up vOTU count, carrier count and RPKM share per cohort and taxon, from realm to family."""
    warehouse = open_warehouse(spark, location)
    group_keys = ["cohort_type", "taxon_rank", "taxon"]
    # Each vOTU has one lineage, so vOTU counts and RPKM can be pre-aggregated by lineage.
    # Distinct sample counts are not additive and are computed separately.
    lineage_totals = materialize(
        cohort_abundances(warehouse)
        .join(warehouse.taxonomy, "votu_id")
        .groupBy("cohort_type", "predicted_taxonomy")
        .agg(count("*").alias("votus"), F.sum("rpkm").alias("rpkm"))
    )
    abundance = (
        lineage_totals.select("*", inline(taxa_by_rank()))
        .groupBy(*group_keys)
        .agg(F.sum("votus").alias("votu_count"), F.sum("rpkm").alias("total_rpkm"))
    )
    carrier_counts = count_carriers_by_label(
        warehouse, warehouse.taxonomy.select("votu_id", inline(taxa_by_rank()))
    )
    cohort_totals = lineage_totals.groupBy("cohort_type").agg(
        F.sum("rpkm").alias("cohort_rpkm")
    )
    return lookup(
        abundance.join(carrier_counts, group_keys), cohort_totals, "cohort_type"
    ).select(
        *group_keys,
        "votu_count",
        "sample_count",
        col("total_rpkm").cast("decimal(22,4)"),
        safe_divide("total_rpkm", "cohort_rpkm").alias("rpkm_share"),
    )


def core_virome(spark: SparkSession, location: str) -> DataFrame:
    """Return the vOTUs detected in at least half of a cohort's samples, overall and per study."""
    warehouse = open_warehouse(spark, location)
    group_keys = ["group_scope", "study_accession", "cohort_type"]

    def explode_scopes(df: DataFrame) -> DataFrame:
        scopes_expr = (
            "stack(2, 'all', '', 'study', study) AS (group_scope, study_accession)"
        )
        scoped_df = df.withColumnRenamed("study_accession", "study").selectExpr(
            "*", scopes_expr
        )
        return scoped_df.where(isnotnull("study_accession"))

    scoped_samples = explode_scopes(warehouse.samples)
    group_sizes = scoped_samples.groupBy(*group_keys).agg(
        count("*").alias("group_samples")
    )
    votu_totals = (
        explode_scopes(detections(warehouse).join(warehouse.samples, "sample_id"))
        .groupBy(*group_keys, "votu_id")
        .agg(count("*").alias("carriers"), F.sum("rpkm").alias("rpkm"))
    )
    core_votus = lookup(votu_totals, group_sizes, group_keys).where(
        "2 * carriers >= group_samples"
    )
    return with_contig(core_votus, warehouse).select(
        *group_keys,
        "contig_id",
        "group_samples",
        "carriers",
        safe_divide("carriers", "group_samples").alias("prevalence"),
        safe_divide("rpkm", "carriers").alias("mean_rpkm"),
    )


def approx_taxon_richness(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct vOTUs and carriers per family, for each cohort and for both ('ALL').

    HyperLogLog sketches per study, cohort and family are published to ``output`` as
    ``richness_sketches``. The result is computed from them alone; see :func:`merge_richness`.
    """
    warehouse = open_warehouse(spark, location)
    families = warehouse.taxonomy.select(
        "votu_id", taxon_or_unclassified("family").alias("family")
    )
    sketches = (
        detections(warehouse)
        .join(warehouse.samples, "sample_id")
        .join(families, "votu_id")
        .groupBy("study_accession", "cohort_type", "family")
        .agg(
            count("*").alias("detections"),
            hll_sketch_agg("votu_id", SKETCH_PRECISION).alias("votus"),
            hll_sketch_agg("sample_id", SKETCH_PRECISION).alias("samples"),
        )
    )
    output_path = output or new_output_path(spark, "richness")
    snapshot = publish_tables(spark, output_path, {"richness_sketches": sketches})
    return merge_richness(snapshot.read("richness_sketches"))


def merge_richness(sketches: DataFrame) -> DataFrame:
    """Merge the stored sketches of any subset of studies without scanning the fact table."""
    return (
        sketches.withColumn("cohort_type", explode(array("cohort_type", lit("ALL"))))
        .groupBy("family", "cohort_type")
        .agg(
            F.sum("detections").alias("detections"),
            hll_sketch_estimate(hll_union_agg("votus")).alias("approx_votus"),
            hll_sketch_estimate(hll_union_agg("samples")).alias("approx_samples"),
        )
    )
