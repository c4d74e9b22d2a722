"""Read-only jobs that preview the effect of loading the landed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from viromart.functions import cells
from viromart.operators.ordering import add_global_row_number
from viromart.operators.upsert import max_id_subquery, last_per_key
from viromart.operators.validation import (
    select_accepted_lines,
    parse_and_validate_lines,
)
from viromart.plans.ingest.loader import validate_lines, with_sample_name
from viromart.plans.ingest.tallies import run_counts, run_verdicts
from viromart.schema import FACTS, MEASURES
from viromart.sources.formats import COVERAGE, LOAD_ORDER, MANIFEST, SUMMARY
from viromart.sources.landing import LinesByKind, read_lines
from viromart.sources.warehouse import open_warehouse


def load_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run would commit and, if not, the first phase in which it fails."""
    lines = read_lines(spark, folder)
    return run_verdicts(lines, _parse_accepted_lines(lines))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each valid run's samples, vOTUs, genes and metric lines (total and per sample)."""
    lines = read_lines(spark, folder)
    return run_counts(lines, _parse_accepted_lines(lines))


def load_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Report which changed measures of existing facts a load would update or leave stale."""
    warehouse = open_warehouse(spark, folder)
    validated_runs = validate_lines(
        read_lines(spark, folder, [MANIFEST, SUMMARY, COVERAGE])
    )
    key_cols = ["sample_name", "contig_id"]
    lines = with_sample_name(validated_runs.loadable(COVERAGE))
    latest = last_per_key(
        lines.select(*key_cols, *LOAD_ORDER, struct(*MEASURES).alias("new")),
        key_cols,
        LOAD_ORDER,
    )

    def list_changed_measures(measures: set[str]) -> Column:
        names = (
            expr(f"IF({name} <=> new.{name}, NULL, '{name}')")
            for name in sorted(measures)
        )
        return concat_ws(",", *names)

    return (
        latest.join(warehouse.samples, "sample_name")
        .join(warehouse.taxonomy, "contig_id")
        .join(warehouse.facts, list(FACTS.key))
        .select(
            *key_cols,
            "run_id",
            list_changed_measures(set(FACTS.updatable)).alias("refreshed"),
            list_changed_measures(set(MEASURES) - set(FACTS.updatable)).alias(
                "left_stale"
            ),
            col("rpkm").alias("old_rpkm"),
            col("new.rpkm").alias("new_rpkm"),
        )
    )


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to new contigs in load order, preserving existing ids."""
    existing = open_warehouse(spark, folder).taxonomy.select("contig_id", "votu_id")
    incoming = (
        read_lines(spark, folder, [SUMMARY])[SUMMARY]
        .where(f"NOT {cells.is_missing('contig_id')}")
        .groupBy("contig_id")
        .agg(F.min(struct(*LOAD_ORDER)).alias("first_line"))
        .select("contig_id", "first_line.*")
    )
    new_contigs = add_global_row_number(
        incoming.join(existing, "contig_id", "left_anti"), LOAD_ORDER, "arrival"
    )
    votu_id = max_id_subquery(existing, "votu_id") + col("arrival")
    return existing.withColumn("is_new", lit(False)).unionByName(
        new_contigs.select(
            "contig_id", votu_id.alias("votu_id"), lit(True).alias("is_new")
        )
    )


def quality_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a Type 2 (SCD) history of each contig's quality tier, with periods bounded by run ids.

    A load overwrites the tier, so this is the only record of upgrades and downgrades.
    """
    summaries = validate_lines(read_lines(spark, folder, [SUMMARY])).loadable(SUMMARY)
    per_run = summaries.groupBy("contig_id", col("run_id").alias("from_run")).agg(
        max_by("checkv_quality", "line_no").alias("checkv_quality")
    )
    existing = open_warehouse(spark, folder).quality.select(
        "contig_id", "checkv_quality"
    )

    # Pre-aggregation limits each window partition to one row per run, even for skewed contigs.
    contig_window = Window.partitionBy("contig_id").orderBy(asc_nulls_first("from_run"))
    return (
        per_run.unionByName(existing, allowMissingColumns=True)
        .withColumn("previous", lag("checkv_quality").over(contig_window))
        .where("NOT previous <=> checkv_quality")
        .select(
            "contig_id",
            row_number().over(contig_window).alias("period_no"),
            "checkv_quality",
            "from_run",
            lead("from_run").over(contig_window).alias("to_run"),
        )
    )


def _parse_accepted_lines(lines: LinesByKind) -> LinesByKind:
    return {
        kind: parse_and_validate_lines(select_accepted_lines(lines, kind), kind)
        for kind in lines
    }
