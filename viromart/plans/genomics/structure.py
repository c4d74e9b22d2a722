"""Gene arrangement along contigs. Genes are deduplicated, keeping the latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from viromart.functions.annotations import has_known_function
from viromart.operators.ordering import max_before, with_running
from viromart.operators.upsert import last_per_key
from viromart.sources.warehouse import open_warehouse


def gene_neighbor_pairs(
    spark: SparkSession, location: str, min_votus: int = 2
) -> DataFrame:
    """Count unordered pairs of known functions on adjacent genes in at least ``min_votus`` contigs."""
    position_keys = ["contig_id", "gene_number"]
    numbered_genes = open_warehouse(spark, location).genes.where(
        isnotnull("gene_number")
    )
    genes = last_per_key(
        numbered_genes.select(
            *position_keys, "gene_id", "genomad_annotation", "strand"
        ),
        position_keys,
        ["gene_id"],
    ).where(has_known_function())
    is_adjacent = expr(
        "l.contig_id = r.contig_id AND bigint(l.gene_number) + 1 = r.gene_number"
    )
    function_cols = ("l.genomad_annotation", "r.genomad_annotation")
    return (
        genes.alias("l")
        .join(genes.alias("r"), is_adjacent)
        .withColumns(
            {
                "function_a": least(*function_cols),
                "function_b": greatest(*function_cols),
            }
        )
        .groupBy("function_a", "function_b")
        .agg(
            count("*").alias("pair_count"),
            count_distinct("l.contig_id").alias("votu_count"),
            count_if(col("l.strand") == col("r.strand")).alias("same_strand_count"),
        )
        .where(col("votu_count") >= min_votus)
    )


def genome_architecture(spark: SparkSession, location: str) -> DataFrame:
    """Compute coding bases, the longest non-coding gap and strand switches for each contig.

    All three come from a single pass ordered by gene start. Each gene is compared with the maximum
    end position of the preceding genes and with the strand of the previous stranded gene.
    """
    warehouse = open_warehouse(spark, location)
    gene_keys = ["contig_id", "viral_gene_id"]
    gene_records = warehouse.genes.select(
        *gene_keys, "gene_id", "gene_start", "gene_end", "strand"
    )
    lengths = warehouse.quality.selectExpr(
        "contig_id", "bigint(virus_length_bp) AS length"
    )
    genes = (
        last_per_key(gene_records, gene_keys, ["gene_id"])
        .drop("viral_gene_id")
        .join(lengths, "contig_id")
    )

    length, strand = col("length"), col("strand")
    clipped_start = greatest("gene_start", lit(1))
    clipped_end = least("gene_end", length)
    is_valid_interval = (col("gene_start") <= col("gene_end")) & (
        clipped_start <= clipped_end
    )
    valid_end = when(is_valid_interval, clipped_end)
    is_stranded = strand.isin(1, -1) & isnotnull("gene_start")
    genes_with_previous = with_running(
        genes,
        ["contig_id"],
        ["gene_start", "gene_id"],
        reach=max_before(valid_end),
        previous=max_before(
            when(is_stranded, struct("gene_start", "gene_id", "strand"))
        ),
    )

    prev_max_end = zeroifnull("reach")
    coding_bp = F.sum(
        greatest(valid_end - greatest(prev_max_end, clipped_start - 1), lit(0))
    )
    gap_before = when(is_valid_interval, clipped_start - 1 - prev_max_end)
    gap_at_end = length - zeroifnull(F.max(valid_end))
    return (
        genes_with_previous.groupBy("contig_id", "length")
        .agg(
            count("*").alias("genes"),
            coding_bp.alias("coding_bp"),
            when(length > 0, coding_bp / length).alias("coding_density"),
            greatest(F.max(gap_before), gap_at_end, lit(0)).alias("longest_gap_bp"),
            count_if(is_stranded & (strand != col("previous.strand"))).alias(
                "strand_switches"
            ),
        )
        .drop("length")
    )
