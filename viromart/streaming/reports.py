"""Incrementally maintained abundance ranking and differential abundance reports."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.streaming import DataStreamWriter

from viromart.functions.abundance import (
    ENRICHMENT_FOLD,
    max_by_cohort,
    enrichment_pattern,
    is_detection,
    rpkm_or_zero,
)
from viromart.operators.ordering import top_n_per_group
from viromart.operators.upsert import last_per_key
from viromart.operators.validation import parse_and_validate_lines, good_lines
from viromart.plans.ingest.loader import with_sample_name
from viromart.plans.star import with_cohort, with_contig
from viromart.schema import COHORTS
from viromart.session import materialize
from viromart.sources.formats import COVERAGE, LOAD_ORDER, MANIFEST, SUMMARY
from viromart.sources.landing import read_lines
from viromart.sources.snapshots import Transaction, Snapshot
from viromart.sources.warehouse import Warehouse, open_warehouse
from viromart.streaming.ingest import METRIC_KEY
from viromart.streaming.replay import DEFAULT_BATCHES, replay
from viromart.streaming.sink import (
    ChangeLog,
    create_table_if_not_exists,
    make_batch_validator,
    versioned_sink,
)

COVERAGE_CHANGES = ChangeLog(
    "coverage_changes", partial(last_per_key, key=METRIC_KEY, order=LOAD_ORDER)
)
LABEL_CHANGES = ChangeLog(
    "labels", partial(last_per_key, key=["votu_id"], order=["facts_seen"])
)


def maintain_ranking(
    coverage: DataFrame,
    location: str,
    *,
    manifest: DataFrame,
    summary: DataFrame,
    top: int = 10,
) -> DataStreamWriter:
    """Write each cohort's ``top`` (sample, contig) pairs by RPKM to ``ranking`` after every batch.

    A correction can demote a ranked pair and promote any other, so changes are retained for all
    pairs. The pairs at or above the previous threshold usually still fill the ranking, in which
    case only those need to be deduplicated to their latest line.
    """
    valid_manifest = good_lines(parse_and_validate_lines(manifest, MANIFEST)).select(
        *MANIFEST.columns, *LOAD_ORDER
    )
    cohorts = materialize(
        last_per_key(valid_manifest, ["sample_name"], LOAD_ORDER).drop(*LOAD_ORDER)
    )
    validate_batch = make_batch_validator(
        COVERAGE, {MANIFEST: manifest, SUMMARY: summary}
    )
    output_columns = [*METRIC_KEY, "cohort_type", "abundance_rank", "rpkm"]

    def select_abundances(lines: DataFrame) -> DataFrame:
        return with_sample_name(lines).select(
            *METRIC_KEY, *LOAD_ORDER, "covered_fraction", "rpkm"
        )

    def update_ranking(txn: Transaction, min_rpkm: Decimal) -> None:
        meets_threshold = is_detection() & (col("rpkm") >= min_rpkm)
        changes = txn.read(COVERAGE_CHANGES.table)
        candidate_keys = materialize(
            changes.where(meets_threshold).select(*METRIC_KEY).distinct()
        )
        latest_df = COVERAGE_CHANGES.resolve(
            changes.join(candidate_keys, list(METRIC_KEY), "left_semi")
        )
        candidates = latest_df.where(meets_threshold).join(cohorts, "sample_name")
        ranked_df = top_n_per_group(
            candidates, ["cohort_type"], "rpkm", top, "abundance_rank"
        )
        txn.replace("ranking", ranked_df.select(*output_columns))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        COVERAGE_CHANGES.append(txn, select_abundances(validate_batch(txn, batch_df)))
        previous_threshold = _ranking_threshold(txn.read("ranking"), top)
        update_ranking(txn, previous_threshold)
        if previous_threshold and not _ranking_threshold(txn.read("ranking"), top):
            update_ranking(txn, Decimal(0))

    changes_template = select_abundances(parse_and_validate_lines(coverage, COVERAGE))
    create_table_if_not_exists(location, COVERAGE_CHANGES.table, changes_template)
    ranking_template = changes_template.selectExpr(
        "*", "'' AS cohort_type", "0L AS abundance_rank"
    )
    create_table_if_not_exists(
        location, "ranking", ranking_template.select(*output_columns)
    )
    return versioned_sink(coverage, location, process_batch)


def maintain_differential(
    facts: DataFrame, location: str, *, warehouse: Warehouse
) -> DataStreamWriter:
    """Write each vOTU's cohort comparison to the change log for :func:`current_labels`.

    The state store holds three aggregates per vOTU, and each batch appends only the updated rows.
    A label is retracted if a negative abundance brings the vOTU's total to zero or below.
    """
    cohort_maxima = (
        with_cohort(facts, warehouse)
        .groupBy("votu_id")
        .agg(count("*").alias("facts_seen"), *max_by_cohort("rpkm"))
    )
    case_rpkm = rpkm_or_zero("rpkm_nd")
    control_rpkm = rpkm_or_zero("rpkm_nt")
    label = when(
        case_rpkm + control_rpkm > 0,
        enrichment_pattern(case_rpkm, control_rpkm, ENRICHMENT_FOLD),
    )
    labels = cohort_maxima.withColumns(
        dict(rpkm_nd=case_rpkm, rpkm_nt=control_rpkm, enrichment_pattern=label)
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(LABEL_CHANGES.table, batch_df)

    create_table_if_not_exists(location, LABEL_CHANGES.table, labels)
    return versioned_sink(labels, location, process_batch)


def current_labels(snapshot: Snapshot, warehouse: Warehouse) -> DataFrame:
    """Return the latest cohort comparison for each vOTU with a positive total abundance."""
    latest_df = LABEL_CHANGES.read(snapshot)
    labels = with_contig(latest_df.dropna(subset="enrichment_pattern"), warehouse)
    return labels.select(
        "contig_id", "facts_seen", "rpkm_nd", "rpkm_nt", "enrichment_pattern"
    )


def stream_abundance_ranking(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the landed coverage and return each cohort's final top ten."""
    lines = read_lines(spark, folder, [MANIFEST, SUMMARY, COVERAGE])
    build_writer = partial(
        maintain_ranking, manifest=lines[MANIFEST], summary=lines[SUMMARY]
    )
    return replay(build_writer, [lines[COVERAGE]], output, batches).read("ranking")


def stream_differential_abundance(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored facts in load order and return the final labels."""
    warehouse = open_warehouse(spark, location)
    facts = warehouse.facts.select("metric_id", "sample_id", "votu_id", "rpkm")
    build_writer = partial(maintain_differential, warehouse=warehouse)
    snapshot = replay(build_writer, [facts], output, batches, arrival=col("metric_id"))
    return current_labels(snapshot, warehouse)


def _ranking_threshold(ranking: DataFrame, top: int) -> Decimal:
    """Return the minimum RPKM in the ranking, or 0 if any cohort has no row at rank ``top``."""
    last_ranks = ranking.where(col("abundance_rank") == top)
    full_cohort_count, min_rpkm = last_ranks.agg(
        count_distinct("cohort_type"), F.min("rpkm")
    ).first()
    return min_rpkm if full_cohort_count == len(COHORTS) else Decimal(0)
