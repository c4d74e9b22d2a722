"""Warehouse loader: read and validate run folders, merge the valid runs and publish the result.

All pending runs are merged in one set-based pass, which is equivalent to applying their lines
sequentially. A run with any invalid line is rejected as a whole, while the other runs still load.

A new row's surrogate key is the maximum existing id plus the serial number of the line that
inserted it. Ids therefore increase in load order without a sort, and lines that insert nothing
leave gaps.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
)

from viromart.functions import cells
from viromart.operators.constraints import enforce, repeated_keys
from viromart.operators.joins import lookup, union_all
from viromart.operators.upsert import (
    deduplicate_changes,
    filter_effective_changes,
    max_id_subquery,
    upsert,
    with_defaults,
)
from viromart.operators.validation import (
    select_accepted_lines,
    parse_and_validate_lines,
    explode_cell_errors,
)
from viromart.plans.ingest.tallies import run_counts
from viromart.schema import (
    FACTS,
    GENES,
    MEASURES,
    QUALITY,
    SAMPLES,
    TABLES,
    TAXONOMY,
    Table,
)
from viromart.session import run_concurrently, materialize, release
from viromart.sources.formats import (
    ANNOTATION,
    COVERAGE,
    LINE_KEY,
    MANIFEST,
    STANDARD_LAYOUT,
    SUMMARY,
    FileKind,
    RunLayout,
)
from viromart.sources.landing import LinesByKind
from viromart.sources.run_folders import MISSING_FILE, RunFiles, RunFolders
from viromart.sources.snapshots import FILE_COLUMN, Transaction, Snapshot

log = logging.getLogger(__name__)

# Audit tables, published in the same transaction as the rows they describe.
LOAD_LOG = "load_log"
LOAD_PROBLEMS = "load_problems"

_ACCESSION_TOO_LONG = cells.too_long("read_accession", SAMPLES["read_accession"])


@dataclass(frozen=True)
class ValidatedRuns:
    """Validation results for a batch of runs.

    ``converted`` holds the accepted ``lines`` cast to the warehouse types, ``problems`` holds all
    validation errors and warnings, and ``outcomes`` has one row per run with its status,
    'committed' or 'rejected'.
    """

    lines: LinesByKind
    converted: LinesByKind
    problems: DataFrame
    outcomes: DataFrame

    def loadable(self, kind: FileKind) -> DataFrame:
        """Return the accepted lines of this file kind, excluding rejected runs."""
        return self._of_committed_runs(self.converted[kind].drop("findings"))

    def counts(self) -> DataFrame:
        """Return the record counts for each committed run; see :func:`run_counts`."""
        return self._of_committed_runs(run_counts(self.lines, self.converted))

    def _of_committed_runs(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.outcomes.where("status = 'committed'"), "run_id", "left_semi"
        )


def load_runs(
    spark: SparkSession,
    input_root: str,
    location: str,
    dry_run: bool = False,
    *,
    accessions: DataFrame | None = None,
    layout: RunLayout = STANDARD_LAYOUT,
    cohort_labels: Mapping[str, str] | None = None,
    run_id: int | None = None,
    retry: bool = False,
    reload: bool = False,
    max_runs: int | None = None,
) -> ValidatedRuns | None:
    """Load the run folders under ``input_root`` into the warehouse at ``location``.

    Previously committed or rejected runs are skipped, so an interrupted load is safe to restart.
    Returns the validated runs, or None if no runs were pending.

    Args:
        dry_run: read and validate everything without modifying the warehouse.
        accessions: lookup table from ``sample_name`` to ``read_accession``. Unmatched samples get
            null. Accessions that exceed the length limit are reported and also stored as null.
        layout: the file layout within a run folder.
        cohort_labels: maps study-specific labels to cohort types, such as ``{"Cases": "ND"}``.
        run_id: treat ``input_root`` itself as the folder of a single run with this id.
        retry: also process previously rejected runs, for example after their files were corrected.
        reload: process every folder, even if already loaded. This appends duplicate gene rows.
        max_runs: the maximum number of runs to load; the rest stay pending for the next load.
    """
    if run_id is None:
        folders = RunFolders.under(spark, input_root)
    else:
        folders = RunFolders.single(spark, input_root, run_id)
    snapshot = Snapshot.latest(spark, location)
    if not snapshot.version:
        raise FileNotFoundError(
            f"There is no warehouse at {location}; create it first."
        )

    pending_runs = (
        list(folders.names) if reload else get_pending_runs(folders, snapshot, retry)
    )
    if not pending_runs[:max_runs]:
        log.info("No run under %s is left to load.", input_root)
        return None
    files = folders.only(pending_runs[:max_runs]).read(layout=layout)
    validated_runs = validate_files(files, cohort_labels)
    if not dry_run:
        draft = snapshot.draft()
        stage_runs(draft, validated_runs, accessions)
        draft.publish()
    return validated_runs


def get_pending_runs(
    folders: RunFolders,
    snapshot: Snapshot,
    retry: bool = False,
    log_table: str = LOAD_LOG,
) -> list[int]:
    """Return the ids of runs not yet logged (with ``retry``, not yet committed), in load order."""
    if log_table not in snapshot.tables:
        return list(folders.names)
    logged_runs = snapshot.read(log_table)
    processed_runs = logged_runs.where("status = 'committed'") if retry else logged_runs
    return sorted(
        row.run_id
        for row in folders.runs.join(processed_runs, "run_id", "left_anti").collect()
    )


def validate_files(
    files: RunFiles, cohort_labels: Mapping[str, str] | None = None
) -> ValidatedRuns:
    """Validate the structure and cell values of the input files."""
    lines = {kind: files.lines(kind) for kind in files.kinds}
    if cohort_labels:
        lines[MANIFEST] = _relabel_cohorts(lines[MANIFEST], cohort_labels)
    return validate_lines(lines, files.runs, files.problems())


def validate_lines(
    lines: LinesByKind,
    runs: DataFrame | None = None,
    file_problems: DataFrame | None = None,
) -> ValidatedRuns:
    """Validate every accepted line, including those superseded by a later line."""
    spark = next(iter(lines.values())).sparkSession

    def parse_lines(kind: FileKind) -> DataFrame:
        return materialize(
            parse_and_validate_lines(select_accepted_lines(lines, kind), kind)
        )

    tasks = [partial(parse_lines, kind) for kind in lines]
    if file_problems is not None:
        tasks.append(partial(materialize, file_problems))
    results = run_concurrently(spark, *tasks)
    converted = dict(zip(lines, results))
    cell_errors = [explode_cell_errors(df, kind) for kind, df in converted.items()]
    problems = materialize(
        union_all([*cell_errors, *results[len(lines) :]]).hint("rebalance")
    )
    if runs is None:
        runs = union_all(df.select("run_id") for df in lines.values()).distinct()
    outcomes, _ = run_concurrently(
        spark,
        lambda: materialize(_compute_run_outcomes(runs, problems)),
        lambda: log_validation_warnings(problems),
    )
    return ValidatedRuns(lines, converted, problems, outcomes)


def log_validation_warnings(problems: DataFrame) -> None:
    """Log one warning per file kind and problem type, with its count and first occurrence."""
    summary = problems.groupBy("table_name", "problem").agg(
        F.count("*"), F.min(struct("run_id", "file_sample", "line_no", "column_name"))
    )
    for table_name, problem, count, first_occurrence in sorted(summary.collect()):
        position = ", ".join(
            f"{name} {value}"
            for name, value in first_occurrence.asDict().items()
            if value
        )
        log.warning("%s: %d x %s, first at %s", table_name, count, problem, position)


def stage_runs(
    draft: Transaction,
    checked: ValidatedRuns,
    accessions: DataFrame | None = None,
    tables: Collection[Table] = TABLES,
    log_table: str = LOAD_LOG,
) -> None:
    """Merge the valid runs into ``tables`` within the transaction, and log every run's outcome.

    Loading a subset of the tables requires a separate ``log_table``; otherwise a later full load
    would skip those runs. Lines must have a ``serial`` column, as those read from run folders do.
    """
    dimension_tasks = {
        SAMPLES: lambda: _merge_samples(draft, checked.loadable(MANIFEST), accessions),
        QUALITY: lambda: _merge_contigs(draft, QUALITY, checked.loadable(SUMMARY)),
        TAXONOMY: lambda: _merge_contigs(draft, TAXONOMY, checked.loadable(SUMMARY)),
        GENES: lambda: _append_genes(draft, checked.loadable(ANNOTATION)),
    }
    log_entries = checked.outcomes.withColumn("loaded_at", current_timestamp())
    run_concurrently(
        draft.spark,
        *(task for table, task in dimension_tasks.items() if table in tables),
        partial(draft.append, log_table, log_entries),
        partial(_write_validation_errors, draft, checked, accessions),
    )
    # Merge facts last, since they reference the surrogate keys just assigned to the dimensions.
    if FACTS in tables:
        _merge_facts(draft, checked.loadable(COVERAGE))


def with_sample_name(coverage: DataFrame) -> DataFrame:
    """Add ``sample_name`` in its stored form, dropping trailing spaces beyond the length limit."""
    max_length = SAMPLES["sample_name"].max_length
    return coverage.withColumn("sample_name", substring("file_sample", 1, max_length))


def _relabel_cohorts(manifest: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    raw_label = expr(f"coalesce({cells.present('cohort_type')}, sample_name)")
    cohort_map = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return manifest.withColumn(
        "cohort_type", coalesce(cohort_map[raw_label], "cohort_type")
    )


def _compute_run_outcomes(runs: DataFrame, problems: DataFrame) -> DataFrame:
    is_warning = col("problem") == MISSING_FILE
    counts = (
        runs.unionByName(problems.select("run_id", "problem"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count_if(~is_warning).alias("faults"),
            count_if(is_warning).alias("missing_files"),
        )
    )
    return counts.withColumn("status", expr("IF(faults > 0, 'rejected', 'committed')"))


def _write_validation_errors(
    draft: Transaction, checked: ValidatedRuns, accessions: DataFrame | None
) -> None:
    """Append the validation problems, plus one for each manifest line with an overlong accession."""
    draft.append(LOAD_PROBLEMS, checked.problems)
    if accessions is None or accessions.where(_ACCESSION_TOO_LONG).isEmpty():
        return
    overlong_accessions = accessions.where(_ACCESSION_TOO_LONG).select(
        "sample_name", "read_accession"
    )
    problems = (
        checked.loadable(MANIFEST)
        .join(overlong_accessions, "sample_name")
        .selectExpr(
            "'accessions' AS table_name",
            *LINE_KEY,
            "'read_accession' AS column_name",
            "read_accession AS cell_text",
            "'too_long' AS problem",
        )
    )
    log_validation_warnings(problems)
    draft.append(LOAD_PROBLEMS, problems)


def _merge_samples(
    draft: Transaction, manifest: DataFrame, accessions: DataFrame | None
) -> None:
    lines = manifest.select("serial", *MANIFEST.columns)
    samples = deduplicate_changes(lines, SAMPLES.key, ["serial"], ["cohort_type"])
    if accessions is None:
        _upsert(
            draft,
            SAMPLES,
            samples.withColumn("read_accession", lit(None).cast("string")),
        )
    else:
        enforce(repeated_keys(accessions, "accessions", SAMPLES.key))
        max_length = SAMPLES["read_accession"].max_length
        truncated = substring("read_accession", 1, max_length).alias("read_accession")
        valid_accessions = accessions.where(f"NOT ({_ACCESSION_TOO_LONG})").select(
            "sample_name", truncated
        )
        _upsert(draft, SAMPLES, samples.join(valid_accessions, "sample_name", "left"))


def _merge_contigs(draft: Transaction, table: Table, summary: DataFrame) -> None:
    lines = summary.select(
        "serial", *(name for name in SUMMARY.columns if name in table.columns)
    )
    _upsert(
        draft, table, deduplicate_changes(lines, table.key, ["serial"], table.updatable)
    )


def _merge_facts(draft: Transaction, coverage: DataFrame) -> None:
    samples, votus, quality = (
        draft.read(dimension.name).select(*dimension.key, dimension.id)
        for dimension in (SAMPLES, TAXONOMY, QUALITY)
    )
    # Join the two contig dimensions first, so the wide coverage rows are shuffled once for both.
    contigs = votus.join(quality, list(TAXONOMY.key))
    lines = lookup(with_sample_name(coverage), contigs, TAXONOMY.key)
    lines = lines.join(samples, list(SAMPLES.key))
    facts = lines.select("serial", *FACTS.key, QUALITY.id, *MEASURES)
    _upsert(
        draft, FACTS, deduplicate_changes(facts, FACTS.key, ["serial"], FACTS.updatable)
    )


def _append_genes(draft: Transaction, genes: DataFrame) -> None:
    draft.append(GENES.name, with_defaults(_with_new_ids(draft, GENES, genes), GENES))


def _with_new_ids(draft: Transaction, table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn(
        table.id, max_id_subquery(draft.read(table.name), table.id) + col("serial")
    )


def _upsert(draft: Transaction, table: Table, changes: DataFrame) -> None:
    """Upsert ``changes`` (one row per key), rewriting only the files in which a value changes."""
    existing = draft.locate(table.name, changes.select(*table.key))
    changes_with_ids = _with_new_ids(draft, table, changes)
    effective_changes = materialize(
        filter_effective_changes(existing, changes_with_ids, table, FILE_COLUMN)
    )
    updates = effective_changes.where(isnotnull(FILE_COLUMN))
    upserts = effective_changes.where(isnull(FILE_COLUMN)).unionByName(
        updates.dropDuplicates(list(table.key))
    )
    draft.rewrite(
        table.name,
        updates.select(FILE_COLUMN),
        lambda target: upsert(target, upserts, table),
    )
    release(effective_changes)
