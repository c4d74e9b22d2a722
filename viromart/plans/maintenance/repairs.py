"""Jobs that repair the two side effects of reloading a run: duplicate genes and stale TPM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from viromart.functions.hashing import row_hash
from viromart.schema import FACTS, GENES
from viromart.session import materialize
from viromart.sources.warehouse import open_for_update


def gene_deduplication(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate genes, keeping the latest record for each.

    Returns every gene with its original number of copies and whether their values conflicted.
    """
    warehouse = open_for_update(spark, location, output)
    gene_key = ["contig_id", "viral_gene_id"]
    content_hash = row_hash(
        name for name in GENES.columns if name not in (*gene_key, GENES.id)
    )
    duplicates = materialize(
        warehouse.genes.withColumn("content", content_hash)
        .groupBy(*gene_key)
        .agg(
            F.max(GENES.id).alias("latest_id"),
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
        .where(col("copies") > 1)
    )

    def drop_older_duplicates(genes: DataFrame) -> DataFrame:
        joined = genes.join(duplicates, gene_key, "left")
        return joined.where("latest_id IS NULL OR latest_id = gene_id").select(
            *GENES.columns
        )

    draft = warehouse.draft(output)
    draft.rewrite(GENES.name, duplicates.select(*gene_key), drop_older_duplicates)
    duplicate_stats = duplicates.drop(*gene_key).withColumnRenamed(
        "latest_id", GENES.id
    )
    return (
        draft.publish()
        .read(GENES.name)
        .join(duplicate_stats, GENES.id, "left")
        .select(*gene_key, GENES.id, "genomad_annotation", "copies", "conflicting")
        .fillna({"copies": 1, "conflicting": False})
    )


def tpm_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Recompute TPM as each fact's RPKM divided by its sample's total positive RPKM, times 1e6.

    A null or negative RPKM gives a null TPM. Returns every fact with its old and new value.
    """
    warehouse = open_for_update(spark, location, output)
    positive_facts = warehouse.facts.where(col("rpkm") > 0)
    sample_totals = materialize(
        positive_facts.groupBy("sample_id").agg(F.sum("rpkm").alias("total"))
    )
    # Integer division gives the exact quotient in units of 0.0001, rounded half up. Decimal
    # division rounds its own result first, which could cause a double-rounding error.
    rounded_tpm = expr("((rpkm * 20000000000 + total) div (total * 2)) * 0.0001")
    new_tpm = (
        when(col("rpkm") > 0, rounded_tpm)
        .when(col("rpkm") == 0, 0)
        .cast(FACTS["tpm"].type)
    )
    facts = warehouse.facts.join(sample_totals, "sample_id", "left").withColumn(
        "new_tpm", new_tpm
    )

    draft = warehouse.draft(output)
    draft.replace(
        FACTS.name, facts.withColumn("tpm", col("new_tpm")).select(*FACTS.columns)
    )
    draft.publish()
    return facts.selectExpr(
        "metric_id", "sample_id", "votu_id", "tpm AS old_tpm", "new_tpm"
    )
