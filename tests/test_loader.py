"""Test the run loader's upserts, rejections and retries. The invalid values are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.example_run import build_example_run, write_run
from tests.support import to_sorted_tuples
from viromart.plans.ingest.loader import LOAD_LOG, LOAD_PROBLEMS, load_runs
from viromart.schema import FACTS, TABLES
from viromart.sources.formats import (
    ANNOTATION,
    COVERAGE,
    MANIFEST,
    STANDARD_LAYOUT,
    SUMMARY,
)
from viromart.sources.snapshots import Transaction
from viromart.sources.warehouse import create_warehouse, open_warehouse

# Each case is (file key, column, invalid value for the first data row, expected error code).
INVALID_CELL_CASES = [
    ((MANIFEST, ""), "cohort_type", "Other", "not_allowed"),
    ((SUMMARY, ""), "virus_length_bp", "NA", "missing"),
    ((SUMMARY, ""), "checkv_quality", "Great", "not_allowed"),
    ((SUMMARY, ""), "completeness", "100.005", "out_of_range"),
    ((SUMMARY, ""), "virus_score", "1.0001", "out_of_range"),
    ((SUMMARY, ""), "marker_enrichment", "1000", "overflow"),
    ((SUMMARY, ""), "completeness", "1e2147483647", "overflow"),
    ((SUMMARY, ""), "genome_type", "x" * 21, "too_long"),
    ((COVERAGE, "ND"), "covered_fraction", "1.000002", "out_of_range"),
    ((COVERAGE, "NT"), "raw_read_count", "-1", "out_of_range"),
    ((ANNOTATION, ""), "strand", "+", "not_a_number"),
]


@pytest.fixture
def location(spark, tmp_path) -> str:
    create_warehouse(spark, f"{tmp_path}/warehouse")
    return f"{tmp_path}/warehouse"


@pytest.fixture
def runs(tmp_path) -> Path:
    return tmp_path / "runs"


def get_row_counts(spark, location: str) -> list[int]:
    """Return the row counts of the samples, quality, taxonomy, genes and facts tables."""
    snapshot = open_warehouse(spark, location).snapshot
    return [snapshot.read(table.name).count() for table in TABLES]


def test_reload_rewrites_only_files_with_changed_values(spark, location, runs):
    run = build_example_run()
    write_run(runs / "1", run)
    load_runs(spark, str(runs), location)
    old_snapshot = open_warehouse(spark, location).snapshot

    run[SUMMARY, ""][0]["virus_score"] = "0.125"
    write_run(runs / "1", run)
    load_runs(spark, str(runs), location, reload=True)
    warehouse = open_warehouse(spark, location)

    rewritten_tables = [
        t.name
        for t in TABLES
        if old_snapshot.read_unshared(t.name, warehouse.snapshot).count()
    ]
    assert rewritten_tables == ["dim_viral_taxonomy"]
    assert to_sorted_tuples(
        warehouse.taxonomy.where("virus_score = 0.125"), "contig_id"
    ) == [("c1",)]
    assert get_row_counts(spark, location) == [2, 6, 6, 16, 11]


def test_validation_error_rejects_only_the_affected_run(spark, location, runs):
    expected = []
    for run_id, (file_key, column, value, error_code) in enumerate(INVALID_CELL_CASES):
        run = build_example_run()
        # The valid row follows the invalid one and would supersede it during deduplication.
        run[file_key].insert(0, run[file_key][0] | {column: value})
        write_run(runs / str(run_id), run)
        expected.append((run_id, 2, column, value, error_code))

    write_run(runs / "20", build_example_run(), without_header="virus_score")
    extra_field_run = build_example_run()
    extra_field_run[ANNOTATION, ""][1]["amr_annotation"] = "one\ttoo many"
    write_run(runs / "21", extra_field_run)
    expected.append((20, 1, "virus_score", None, "missing_header"))
    expected.append((21, 3, None, None, "too_many_fields"))

    valid_run = build_example_run()
    valid_run[COVERAGE, "unlisted"] = [{"contig_id": "c1", "rpkm": "never\tchecked"}]
    write_run(runs / "30", valid_run, without_header="Genome type")
    load_runs(spark, str(runs), location)

    warehouse = open_warehouse(spark, location)
    problems_df = warehouse.snapshot.read(LOAD_PROBLEMS)
    assert (
        to_sorted_tuples(
            problems_df, "run_id", "line_no", "column_name", "cell_text", "problem"
        )
        == expected
    )
    committed_df = warehouse.snapshot.read(LOAD_LOG).where("status = 'committed'")
    assert to_sorted_tuples(committed_df, "run_id") == [(30,)]
    assert get_row_counts(spark, location) == [2, 6, 6, 8, 11]
    assert set(to_sorted_tuples(warehouse.taxonomy, "genome_type")) == {("Unknown",)}


@pytest.mark.parametrize(
    ("absent", "expected"),
    [
        ([(MANIFEST, "")], [0, 6, 6, 8, 0]),
        ([(SUMMARY, "")], [2, 0, 0, 0, 0]),
        ([(COVERAGE, "NT"), (ANNOTATION, "")], [2, 6, 6, 0, 5]),
    ],
)
def test_missing_file_is_treated_as_empty(
    spark, location, runs, caplog, absent, expected
):
    partial_run = {
        file_key: rows
        for file_key, rows in build_example_run().items()
        if file_key not in absent
    }
    write_run(runs / "1", partial_run)
    load_runs(spark, str(runs), location)
    assert get_row_counts(spark, location) == expected
    assert caplog.text.count("missing_file") == len(absent)
    assert all(
        f"{file_format.table}: 1 x missing_file" in caplog.text
        for file_format, _ in absent
    )


def test_reads_exactly_the_coverage_files_listed_in_manifest(spark, location, runs):
    run, sample_names = build_example_run(), ["_S1", ".x", "a*[b] c"]
    run[MANIFEST, ""] = [
        {"sample_name": name, "cohort_type": "ND"} for name in [*sample_names, ".."]
    ]
    run |= {(COVERAGE, name): run[COVERAGE, "ND"] for name in sample_names}
    write_run(runs / "01", run)
    (runs / "01/04_READ_MAPPING/NT/NT_CoverM.tsv.gz").write_text(
        "opening this as gzip would fail"
    )
    accession_rows = [("_S1", "A" * 21), (".x", "B" * 20)]
    accessions_df = spark.createDataFrame(
        accession_rows, ["sample_name", "read_accession"]
    )
    load_runs(spark, str(runs), location, accessions=accessions_df)

    warehouse = open_warehouse(spark, location)
    assert get_row_counts(spark, location) == [4, 6, 6, 8, 15]
    assert (
        to_sorted_tuples(
            warehouse.samples.select("sample_name", "read_accession").dropna()
        )
        == accession_rows[1:]
    )
    problems_df = warehouse.snapshot.read(LOAD_PROBLEMS)
    assert to_sorted_tuples(problems_df, "file_sample", "cell_text", "problem") == [
        ("", "A" * 21, "too_long"),
        ("..", None, "missing_file"),
    ]


def test_run_with_incomplete_files_is_rejected_until_fixed_and_retried(
    spark, location, runs
):
    multiline_cell_run = build_example_run()
    multiline_cell_run[ANNOTATION, ""][0]["genomad_annotation"] = '"large\nsubunit"'
    for run_id, run in enumerate([build_example_run()] * 3 + [multiline_cell_run]):
        write_run(runs / str(run_id), run)
    (runs / "1" / STANDARD_LAYOUT.summary).write_text("")
    (runs / "2" / STANDARD_LAYOUT.annotation).write_text("")
    problems_df = (
        load_runs(spark, str(runs), location)
        .problems.select("run_id", "problem")
        .distinct()
    )
    assert to_sorted_tuples(problems_df) == [
        (1, "missing_header"),
        (2, "missing_header"),
        (3, "unclosed_quote"),
    ]

    write_run(runs / "1", build_example_run())
    assert load_runs(spark, str(runs), location) is None
    retried_df = load_runs(spark, str(runs), location, retry=True).outcomes.select(
        "run_id", "status"
    )
    assert to_sorted_tuples(retried_df) == [
        (1, "committed"),
        (2, "rejected"),
        (3, "rejected"),
    ]
    assert get_row_counts(spark, location) == [2, 6, 6, 16, 11]


def test_dry_run_and_missing_root_write_nothing(spark, location, runs):
    paths_before = sorted(Path(location).rglob("*"))
    with pytest.raises(FileNotFoundError):
        load_runs(spark, str(runs), location)
    write_run(runs / "1", build_example_run())
    result = load_runs(spark, str(runs), location, dry_run=True)
    assert to_sorted_tuples(result.outcomes, "run_id", "status") == [(1, "committed")]
    assert sorted(Path(location).rglob("*")) == paths_before


def test_failed_load_commits_nothing_and_can_be_retried(
    spark, location, runs, monkeypatch
):
    for run_id in ("1", "2"):
        write_run(runs / run_id, build_example_run())
    load_runs(spark, str(runs), location, max_runs=1)
    original_rewrite = Transaction.rewrite

    def fail_on_fact_table(txn, table, *args):
        if table == FACTS.name:
            raise OSError("the cluster went away")
        original_rewrite(txn, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "rewrite", fail_on_fact_table)
        load_runs(spark, str(runs), location)
    assert get_row_counts(spark, location) == [2, 6, 6, 8, 11]

    assert to_sorted_tuples(
        load_runs(spark, str(runs), location).outcomes, "run_id"
    ) == [(2,)]
    assert load_runs(spark, str(runs), location) is None
    assert get_row_counts(spark, location) == [2, 6, 6, 16, 11]
