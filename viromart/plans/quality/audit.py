"""Consistency checks for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    when,
)

from viromart.operators.joins import union_all
from viromart.sources.warehouse import open_warehouse


def warehouse_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find cross-table inconsistencies that the declared constraints do not cover.

    All rules for a table are evaluated in one scan. A comparison with null is not a violation.
    """
    warehouse = open_warehouse(spark, location)
    taxonomy = warehouse.taxonomy.select("votu_id", "contig_id")
    quality = warehouse.quality.select(
        "quality_id", "contig_id", "virus_length_bp", "gene_count"
    )
    gene_counts = warehouse.genes.groupBy("contig_id").agg(
        count_distinct("viral_gene_id").alias("distinct_genes")
    )
    with_gene_counts = quality.join(gene_counts, "contig_id", "left")
    start = col("gene_start")
    end = col("gene_end")
    length = col("virus_length_bp")
    return union_all(
        [
            _find_rule_violations(
                taxonomy.join(quality, "contig_id", "left"),
                "votu_id",
                taxonomy_without_quality=isnull("quality_id"),
            ),
            _find_rule_violations(
                with_gene_counts.join(taxonomy, "contig_id", "left"),
                "quality_id",
                quality_without_taxonomy=isnull("votu_id"),
                gene_count_mismatch=col("gene_count") != col("distinct_genes"),
            ),
            _find_rule_violations(
                warehouse.facts.join(taxonomy, "votu_id").join(
                    quality.withColumnRenamed("contig_id", "quality_contig"),
                    "quality_id",
                ),
                "metric_id",
                fact_quality_mismatch=col("contig_id") != col("quality_contig"),
                fact_length_mismatch=col("contig_length") != length,
                negative_rpkm=col("rpkm") < 0,
            ),
            _find_rule_violations(
                warehouse.genes.join(quality, "contig_id", "left"),
                "gene_id",
                gene_out_of_bounds=(start < 1) | (start > end) | (end > length),
            ),
        ]
    )


def _find_rule_violations(df: DataFrame, id_col: str, **rules: Column) -> DataFrame:
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return df.select(
        explode(violations).alias("rule_name"), col(id_col).alias("row_id"), "contig_id"
    ).where(isnotnull("rule_name"))
