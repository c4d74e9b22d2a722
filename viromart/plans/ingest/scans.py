"""Jobs that inspect delivered files without loading them.

These jobs export runs that were landed as raw text to run folders, then read them with the same
reader as the loader. Read errors are logged and published to the ``problems`` table at ``output``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
)

from viromart.functions import cells
from viromart.plans.ingest.loader import log_validation_warnings
from viromart.session import new_output_path
from viromart.sources.formats import (
    COVERAGE,
    MANIFEST,
    STANDARD_LAYOUT,
    SUMMARY,
    FileKind,
    RunLayout,
)
from viromart.sources.landing import read_file_lines
from viromart.sources.run_export import write_run_folders
from viromart.sources.run_folders import RunFiles, RunFolders
from viromart.sources.snapshots import publish_tables


def scan_tsv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read every vOTU summary as strings, mapping columns by header and missing values to null."""
    folders = _export_run_folders(spark, folder, _file_path_filter(SUMMARY))
    files = _read_and_report(folders, [SUMMARY], output)
    return files.numbered_lines(SUMMARY).selectExpr(
        "run_id", "record_no", *_cell_select_exprs(SUMMARY)
    )


def scan_sample_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the coverage file of each sample in the manifest as strings, adding the sample name."""
    folders = _export_run_folders(
        spark, folder, _file_path_filter(MANIFEST) | _file_path_filter(COVERAGE)
    )
    lines = _read_and_report(folders, [MANIFEST, COVERAGE], output).numbered_lines(
        COVERAGE
    )
    return lines.selectExpr(
        "run_id",
        "file_sample AS sample_name",
        "record_no",
        *_cell_select_exprs(COVERAGE),
    )


def scan_optional_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """List the status of each run's files before loading; see :func:`file_inventory`."""
    return file_inventory(_export_run_folders(spark, folder, lit(True)))


def file_inventory(
    folders: RunFolders, layout: RunLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the status of each expected or present file: 'absent', 'unlisted', 'unusable' or 'ok'.

    For files that a load would read, also list the missing headers and count the lines with too
    few or too many fields.
    """
    files = folders.read(layout=layout)
    file_key = ["run_id", "file_path"]
    count_cols = ["data_lines", "short_lines", "long_lines"]
    line_counts = files.records.groupBy(*file_key).agg(
        count("*").alias("data_lines"),
        count_if(col("surplus") < 0).alias("short_lines"),
        count_if(col("surplus") > 0).alias("long_lines"),
    )
    present_files = (
        files.present.withColumn("absent_headers", array_join("absent_headers", ","))
        .join(line_counts, file_key, "left")
        .fillna(0, count_cols)
    )
    status = (
        when(isnull("expected"), "unlisted")
        .when(isnull("data_lines"), "absent")
        .when(size("absent_required") > 0, "unusable")
        .otherwise("ok")
    )
    return (
        files.all_expected()
        .join(present_files, file_key, "left")
        .join(folders.paths(), file_key, "full")
        .select(*file_key, status.alias("status"), "absent_headers", *count_cols)
    )


def _file_path_filter(kind: FileKind) -> Column:
    """Build a ``file_path`` prefix filter for this file kind that can be pushed down to Parquet."""
    return col("file_path").startswith(STANDARD_LAYOUT.template(kind).partition("{")[0])


def _export_run_folders(
    spark: SparkSession, folder: str, predicate: Column
) -> RunFolders:
    return RunFolders.under(
        spark, write_run_folders(read_file_lines(spark, folder).where(predicate))
    )


def _cell_select_exprs(kind: FileKind) -> list[str]:
    return [f"{cells.present(name)} AS {name}" for name in kind.columns]


def _read_and_report(
    folders: RunFolders, kinds: list[FileKind], output: str | None
) -> RunFiles:
    spark, files = folders.spark, folders.read(kinds)
    location = output or new_output_path(spark, "scan")
    log_validation_warnings(
        publish_tables(spark, location, {"problems": files.problems()}).read("problems")
    )
    return files
