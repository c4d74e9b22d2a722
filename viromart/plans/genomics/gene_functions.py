"""Gene functions, weighted by the abundance of the viruses that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
)

from viromart.functions.abundance import (
    ENRICHMENT_FOLD,
    max_by_cohort,
    safe_divide,
    rpkm_or_zero,
)
from viromart.functions.annotations import has_known_function
from viromart.functions.distributions import hypergeometric_tail
from viromart.operators.false_discovery import with_q_values
from viromart.operators.joins import lookup
from viromart.plans.star import (
    count_carriers_by_label,
    cohort_abundances,
    detections,
    with_cohort,
    with_contig,
)
from viromart.session import materialize
from viromart.sources.warehouse import open_warehouse


def function_abundance_by_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Sum detected RPKM times gene copy number for each cohort and known function.

    Duplicate gene rows from reloads count as one copy.
    """
    warehouse = open_warehouse(spark, location)
    group_keys = ["cohort_type", "genomad_annotation"]
    gene_copies = materialize(
        warehouse.genes.where(has_known_function())
        .groupBy("contig_id", "genomad_annotation")
        .agg(count_distinct("viral_gene_id").alias("copies"))
        .join(warehouse.taxonomy, "contig_id")
        .select("votu_id", "genomad_annotation", "copies")
    )
    abundance = (
        cohort_abundances(warehouse)
        .join(gene_copies, "votu_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("votu_count"),
            F.sum(col("rpkm") * col("copies"))
            .cast("decimal(28,4)")
            .alias("total_rpkm"),
        )
    )
    carrier_counts = count_carriers_by_label(warehouse, gene_copies.drop("copies"))
    cohort_sizes = warehouse.samples.groupBy("cohort_type").agg(
        count("*").alias("cohort_samples")
    )
    return lookup(
        abundance.join(carrier_counts, group_keys), cohort_sizes, "cohort_type"
    ).select(
        *group_keys,
        "votu_count",
        "sample_count",
        "total_rpkm",
        safe_divide("total_rpkm", "cohort_samples").alias("mean_rpkm"),
    )


def function_enrichment(spark: SparkSession, location: str) -> DataFrame:
    """Test each known function for over-representation among case-enriched vOTUs.

    A vOTU is case-enriched if its maximum RPKM in cases is at least twice that in controls. The
    background set is all vOTUs with a positive RPKM and at least one known function.
    """
    warehouse = open_warehouse(spark, location)
    is_case_enriched = rpkm_or_zero("rpkm_nd") >= ENRICHMENT_FOLD * rpkm_or_zero(
        "rpkm_nt"
    )
    max_rpkm = (
        with_cohort(warehouse.facts.where(col("rpkm") > 0), warehouse)
        .groupBy("votu_id")
        .agg(*max_by_cohort("rpkm"))
    )
    # Add a null function to every contig so that the null group holds the background totals.
    function_and_null = explode(array("genomad_annotation", lit(None))).alias(
        "genomad_annotation"
    )
    contig_functions = warehouse.genes.where(has_known_function()).select(
        "contig_id", function_and_null
    )
    counts = materialize(
        lookup(
            contig_functions.distinct(), with_contig(max_rpkm, warehouse), "contig_id"
        )
        .groupBy("genomad_annotation")
        .agg(
            count("*").alias("carriers"),
            count_if(is_case_enriched).alias("case_carriers"),
        )
    )
    _, background_count, enriched_count = counts.where(
        isnull("genomad_annotation")
    ).first() or (None, 1, 0)
    carriers = col("carriers")
    case_carriers = col("case_carriers")
    test_results = counts.where(isnotnull("genomad_annotation")).withColumns(
        {
            "expected": carriers * (enriched_count / background_count),
            "p_value": hypergeometric_tail(
                case_carriers, carriers, enriched_count, background_count
            ),
        }
    )
    return with_q_values(materialize(test_results), "genomad_annotation")


def resistance_gene_burden(spark: SparkSession, location: str) -> DataFrame:
    """Compute the detected vOTU count and RPKM share per sample and drug resistance annotation."""
    warehouse = open_warehouse(spark, location)
    amr_annotations = (
        warehouse.genes.where(col("amr_annotation") != "")
        .join(warehouse.taxonomy, "contig_id")
        .select("votu_id", "amr_annotation")
        .distinct()
    )
    burden = (
        detections(warehouse)
        .join(amr_annotations, "votu_id")
        .groupBy("sample_id", "amr_annotation")
        .agg(count("*").alias("votu_count"), F.sum("rpkm").alias("total_rpkm"))
    )
    sample_totals = (
        detections(warehouse)
        .groupBy("sample_id")
        .agg(F.sum("rpkm").alias("sample_rpkm"))
    )
    return lookup(
        burden, sample_totals.join(warehouse.samples, "sample_id"), "sample_id"
    ).select(
        "sample_name",
        "amr_annotation",
        "cohort_type",
        "votu_count",
        "total_rpkm",
        safe_divide("total_rpkm", "sample_rpkm").alias("rpkm_share"),
    )
