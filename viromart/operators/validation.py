"""Parsing raw input lines into typed rows and reporting validation errors.

A line is *accepted* when it passes the referential checks against the other files of its run; other
lines are dropped without validation. An accepted line is *invalid* when any cell has an error.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from viromart.functions import cells
from viromart.operators.joins import lookup
from viromart.sources.formats import (
    ANNOTATION,
    COVERAGE,
    LINE_KEY,
    MANIFEST,
    SUMMARY,
    ColumnSpec,
    FileKind,
)

CELL_ERROR_TYPES = (
    "missing",
    "not_a_number",
    "overflow",
    "too_long",
    "out_of_range",
    "not_allowed",
)


def distinct_file_keys(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Return the distinct non-missing keys in each run's file of this kind."""
    keyed_lines = lines.where(f"NOT {cells.is_missing(kind.key)}")
    return keyed_lines.select("run_id", kind.key).distinct()


def manifest_samples(manifest: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``file_sample`` of every coverage file listed in the manifests."""
    return distinct_file_keys(manifest, MANIFEST).withColumnRenamed(
        MANIFEST.key, "file_sample"
    )


def select_accepted_lines(
    lines_by_kind: Mapping[FileKind, DataFrame], kind: FileKind
) -> DataFrame:
    """Return the accepted lines for one kind of file.

    A coverage line needs its sample in the manifest and its contig in the summary of the same run.
    A gene needs an id and a contig in that summary. Keys that are already stored are not consulted.
    """
    return filter_by_reference_keys(
        lines_by_kind[kind], kind, get_reference_keys(lines_by_kind, kind)
    )


def get_reference_keys(
    lines_by_kind: Mapping[FileKind, DataFrame], kind: FileKind
) -> list[DataFrame]:
    """Return the DataFrames of distinct keys from other files that this kind's lines must match."""
    samples = [manifest_samples(lines_by_kind[MANIFEST])] if kind is COVERAGE else []
    contigs = (
        [distinct_file_keys(lines_by_kind[SUMMARY], SUMMARY)]
        if kind in (COVERAGE, ANNOTATION)
        else []
    )
    return samples + contigs


def filter_by_reference_keys(
    lines: DataFrame, kind: FileKind, reference_keys: Iterable[DataFrame]
) -> DataFrame:
    """Keep the accepted ``lines``, given the keys from :func:`get_reference_keys`."""
    if kind is ANNOTATION:
        lines = lines.where(f"NOT {cells.is_missing(kind.key)}")
    for keys in reference_keys:
        lines = lookup(lines, keys, keys.columns, "left_semi")
    return lines


def parse_and_validate_lines(
    lines: DataFrame, kind: FileKind, error_types: Collection[str] = CELL_ERROR_TYPES
) -> DataFrame:
    """Cast every cell to its target type, fill in defaults, and check for ``error_types``.

    The added ``findings`` column lists an invalid line's cell errors, and is null for a valid line.
    """
    checks = {
        spec: check
        for spec in kind.cells
        if (check := _error_type_sql(spec, error_types))
    }
    error_structs = ", ".join(
        _error_struct_sql(spec, check) for spec, check in checks.items()
    )
    is_valid = f"coalesce({', '.join(checks.values())}) IS NULL"
    parse_exprs = (
        f"{_parse_sql(spec)} AS {_parsed_column_name(spec.name)}" for spec in kind.cells
    )
    return lines.selectExpr("*", *parse_exprs).selectExpr(
        *(column for column in lines.columns if column not in kind.columns),
        *(f"{_fill_default_sql(spec)} AS {spec.name}" for spec in kind.cells),
        f"IF({is_valid}, NULL, filter(array({error_structs}), f -> f.problem IS NOT NULL)) AS findings",
    )


def good_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(isnull("findings")).drop("findings")


def explode_cell_errors(parsed_lines: DataFrame, kind: FileKind) -> DataFrame:
    """Return each cell error's table, line key, ``column_name``, ``cell_text`` and ``problem``."""
    # With a plain inline, the optimiser would infer a filter that parses every line a second time.
    location_exprs = (f"'{kind.table}' AS table_name", *LINE_KEY)
    errors = parsed_lines.selectExpr(*location_exprs, "inline_outer(findings)")
    return errors.where("problem IS NOT NULL")


def _parsed_column_name(name: str) -> str:
    """Return the column name for a parsed value, which is null if missing or not storable."""
    return f"_value_{name}"


def _parse_sql(spec: ColumnSpec) -> str:
    if spec.field.is_numeric:
        return cells.to_number(spec.name, spec.field.type)
    if spec.field.type == "boolean":
        return cells.is_yes(spec.name)
    text = cells.to_text(spec.name, spec.field)
    return (
        f"IF({cells.is_blank(spec.name)}, NULL, {text})"
        if spec.blank_is_missing
        else text
    )


def _fill_default_sql(spec: ColumnSpec) -> str:
    default_expr = _parsed_column_name(spec.fallback) if spec.fallback else spec.default
    if default_expr is None:
        return _parsed_column_name(spec.name)
    return f"coalesce({_parsed_column_name(spec.name)}, CAST({default_expr} AS {spec.field.type}))"


def _error_type_sql(spec: ColumnSpec, error_types: Collection[str]) -> str | None:
    """Build SQL that returns the first matching error type, or return None if no check applies."""
    raw_col = spec.name
    parsed_col = _parsed_column_name(spec.name)
    field = spec.field
    is_missing = cells.is_missing(raw_col)
    is_number = cells.is_number(raw_col)
    too_long = cells.too_long(raw_col, field)
    conditions = {
        "missing": spec.required and is_missing,
        "not_a_number": field.is_numeric
        and f"{parsed_col} IS NULL AND NOT ({is_missing} OR {is_number})",
        "overflow": field.is_numeric and f"{parsed_col} IS NULL AND {is_number}",
        "too_long": too_long and f"{too_long} AND {parsed_col} IS NOT NULL",
        "out_of_range": cells.out_of_range(parsed_col, field),
        "not_allowed": cells.not_allowed(_fill_default_sql(spec), field),
    }
    branches = [
        f"WHEN {conditions[name]} THEN '{name}'"
        for name in error_types
        if conditions[name]
    ]
    return f"CASE {' '.join(branches)} END" if branches else None


def _error_struct_sql(spec: ColumnSpec, error_type_expr: str) -> str:
    raw_text = (
        f"coalesce({cells.present(spec.name)}, {spec.fallback})"
        if spec.fallback
        else spec.name
    )
    return f"struct('{spec.name}' AS column_name, {raw_text} AS cell_text, {error_type_expr} AS problem)"
