"""Streaming ingestion of coverage, gene and vOTU summary lines.

Unlike in a batch load, an invalid line does not fail its run; only that line goes to ``quarantine``.
Manifests, summaries and the warehouse are static inputs, fixed when the stream is built. Rebuild the
stream after they gain rows, and before any lines that reference those rows arrive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from viromart.functions import cells
from viromart.functions.annotations import is_high_confidence
from viromart.operators.joins import lookup
from viromart.operators.upsert import (
    deduplicate_changes,
    last_per_key,
    overwrite_columns,
)
from viromart.operators.validation import parse_and_validate_lines
from viromart.plans.ingest.loader import with_sample_name
from viromart.plans.reports.catalog import high_confidence_set
from viromart.plans.star import with_contig
from viromart.schema import FACTS, MEASURES, QUALITY, TAXONOMY
from viromart.session import materialize
from viromart.sources.formats import ANNOTATION, COVERAGE, LOAD_ORDER, MANIFEST, SUMMARY
from viromart.sources.landing import read_lines
from viromart.sources.snapshots import Transaction, Snapshot, publish_tables
from viromart.sources.warehouse import Warehouse, open_warehouse
from viromart.streaming.replay import DEFAULT_BATCHES, replay
from viromart.streaming.sink import (
    ChangeLog,
    create_table_if_not_exists,
    make_batch_validator,
    versioned_sink,
)

METRIC_KEY = ("sample_name", "contig_id")
GENE_KEY = ("contig_id", "viral_gene_id")

_INSERT_ONLY_MEASURES = tuple(name for name in MEASURES if name not in FACTS.updatable)
_CONTIG_UPDATABLE_COLUMNS = (*QUALITY.updatable, *TAXONOMY.updatable)

METRIC_CHANGES = ChangeLog(
    "metric_changes", lambda states: _merge_metric_states(states)
)
CONTIG_CHANGES = ChangeLog(
    "contig_changes", partial(last_per_key, key=["contig_id"], order=LOAD_ORDER)
)


def maintain_metrics(
    coverage: DataFrame, location: str, *, manifest: DataFrame, summary: DataFrame
) -> DataStreamWriter:
    """Write the state of each (sample, contig) pair to the change log for :func:`current_metrics`.

    The state tracks the positions of the pair's first and last lines, so out-of-order lines give
    the same result as lines applied in load order.
    """
    validate_batch = make_batch_validator(
        COVERAGE, {MANIFEST: manifest, SUMMARY: summary}
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        METRIC_CHANGES.append(txn, _to_metric_states(validate_batch(txn, batch_df)))

    states = _to_metric_states(parse_and_validate_lines(coverage, COVERAGE))
    create_table_if_not_exists(location, METRIC_CHANGES.table, states)
    return versioned_sink(coverage, location, process_batch)


def current_metrics(snapshot: Snapshot, warehouse: Warehouse) -> DataFrame:
    """Return the metrics of each streamed pair. Existing facts keep their insert-only measures."""
    existing_facts = with_contig(warehouse.facts, warehouse).join(
        warehouse.samples, "sample_id"
    )
    metrics = overwrite_columns(
        METRIC_CHANGES.read(snapshot), existing_facts, METRIC_KEY, _INSERT_ONLY_MEASURES
    )
    return metrics.select(*METRIC_KEY, *MEASURES, "lines_applied")


def maintain_genes(
    genes: DataFrame, location: str, *, summary: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append new genes to ``genes``, deduplicated against the warehouse and earlier batches."""
    columns = [
        *GENE_KEY,
        *LOAD_ORDER,
        *(name for name in ANNOTATION.columns if name not in GENE_KEY),
    ]
    validate_batch = make_batch_validator(ANNOTATION, {SUMMARY: summary})
    # Only genes of contigs in the summary are accepted, so pre-filter the warehouse to those contigs.
    contig_id = expr(cells.to_text("contig_id", TAXONOMY["contig_id"])).alias(
        "contig_id"
    )
    summary_contigs = summary.select(contig_id).distinct()
    warehouse_keys = materialize(
        lookup(
            warehouse.genes.select(*GENE_KEY), summary_contigs, "contig_id", "left_semi"
        )
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = validate_batch(txn, batch_df)
        deduplicated_df = materialize(
            deduplicate_changes(valid_df.select(*columns), GENE_KEY, LOAD_ORDER, [])
        )
        # Semi-join the large set of existing keys against this batch first to avoid shuffling it.
        existing_keys = warehouse_keys.union(txn.read("genes").select(*GENE_KEY))
        duplicate_keys = existing_keys.join(
            deduplicated_df, list(GENE_KEY), "left_semi"
        ).distinct()
        txn.append(
            "genes", deduplicated_df.join(duplicate_keys, list(GENE_KEY), "left_anti")
        )

    create_table_if_not_exists(
        location, "genes", parse_and_validate_lines(genes, ANNOTATION).select(*columns)
    )
    return versioned_sink(genes, location, process_batch)


def maintain_high_confidence(
    summaries: DataFrame, location: str, *, warehouse: Warehouse
) -> DataStreamWriter:
    """Write each contig's latest tier to the change log for :func:`current_high_confidence`.

    Downgraded contigs are retained too, so that a late-arriving older run cannot reinstate them.
    """
    validate_batch = make_batch_validator(SUMMARY, other_files={})

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = validate_batch(txn, batch_df)
        CONTIG_CHANGES.append(
            txn, valid_df.select("contig_id", *LOAD_ORDER, *_CONTIG_UPDATABLE_COLUMNS)
        )

    spark = summaries.sparkSession
    if CONTIG_CHANGES.table not in Snapshot.latest(spark, location).tables:
        null_load_order = (lit(None).cast("bigint").alias(name) for name in LOAD_ORDER)
        existing_contigs = high_confidence_set(warehouse)
        initial_state = existing_contigs.select(
            "contig_id", *null_load_order, *_CONTIG_UPDATABLE_COLUMNS
        )
        publish_tables(spark, location, {CONTIG_CHANGES.table: initial_state})
    return versioned_sink(summaries, location, process_batch)


def current_high_confidence(snapshot: Snapshot) -> DataFrame:
    """Return the high-confidence set, including upgraded genomes and excluding downgraded ones."""
    high_confidence_df = CONTIG_CHANGES.read(snapshot).where(is_high_confidence())
    return high_confidence_df.select(
        "contig_id", *_CONTIG_UPDATABLE_COLUMNS, col("run_id").alias("last_run")
    )


def stream_metrics_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the landed coverage and return each upserted pair with its ``lines_applied``."""
    lines = read_lines(spark, folder, [MANIFEST, SUMMARY, COVERAGE])
    build_writer = partial(
        maintain_metrics, manifest=lines[MANIFEST], summary=lines[SUMMARY]
    )
    snapshot = replay(build_writer, [lines[COVERAGE]], output, batches)
    return current_metrics(snapshot, open_warehouse(spark, folder))


def stream_gene_append(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the landed genes and return each appended gene with its source line."""
    lines = read_lines(spark, folder, [SUMMARY, ANNOTATION])
    warehouse = open_warehouse(spark, folder)
    build_writer = partial(maintain_genes, summary=lines[SUMMARY], warehouse=warehouse)
    appended_genes = replay(build_writer, [lines[ANNOTATION]], output, batches).read(
        "genes"
    )
    return appended_genes.select(
        *GENE_KEY, *LOAD_ORDER, "genomad_annotation", "virus_hallmark"
    )


def stream_high_confidence_view(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the landed summaries over the stored dimensions and return the high-confidence set."""
    summaries = read_lines(spark, folder, [SUMMARY])[SUMMARY]
    build_writer = partial(
        maintain_high_confidence, warehouse=open_warehouse(spark, folder)
    )
    return current_high_confidence(replay(build_writer, [summaries], output, batches))


def _to_metric_states(lines: DataFrame) -> DataFrame:
    position = struct(*LOAD_ORDER)
    return with_sample_name(lines).select(
        *METRIC_KEY,
        *MEASURES,
        lit(1).cast("bigint").alias("lines_applied"),
        position.alias("first_line"),
        position.alias("last_line"),
    )


def _merge_metric_states(states: DataFrame) -> DataFrame:
    """Merge the states of each pair into one row. The merge is commutative and associative."""
    merged = states.groupBy(*METRIC_KEY).agg(
        F.min(struct("first_line", *_INSERT_ONLY_MEASURES)).alias("first"),
        F.max(struct("last_line", *FACTS.updatable)).alias("last"),
        F.sum("lines_applied").alias("lines_applied"),
    )
    return merged.select(*METRIC_KEY, "first.*", "last.*", "lines_applied")
