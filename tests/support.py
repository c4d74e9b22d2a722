"""Helpers for building small test datasets and comparing tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viromart.portable_sql import portable_sql
from viromart.schema import CASE, CONTROL, TABLES
from viromart.sources.formats import COVERAGE, FILE_KINDS

Rows = list[dict[str, Any]]

FIXED_TIMESTAMP = datetime(2026, 1, 5, 12, tzinfo=UTC)

_TIMESTAMP = pa.timestamp("us", tz="UTC")
_PRIMITIVE_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": _TIMESTAMP,
}


def _to_arrow_type(sql_type: str) -> pa.DataType:
    if sql_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, sql_type.removeprefix("decimal(").rstrip(")").split(","))
        )
    return _PRIMITIVE_TYPES[sql_type]


def _build_schemas() -> dict[str, pa.Schema]:
    string, int64 = pa.string(), pa.int64()
    schemas = {
        table.name: {field.name: _to_arrow_type(field.type) for field in table.fields}
        for table in TABLES
    }
    for kind in FILE_KINDS:
        metadata_fields = {"run_id": int64, "line_no": int64, "received_at": _TIMESTAMP}
        schemas[kind.table] = metadata_fields | dict.fromkeys(kind.columns, string)
    schemas[COVERAGE.table] |= {"sample_name": string, "produced_at": _TIMESTAMP}
    schemas["raw_file_lines"] = dict(
        run_id=int64, file_path=string, line_no=int64, line_text=string
    )
    schemas["accession_map"] = dict(sample_name=string, read_accession=string)
    schemas["delete_requests"] = dict(
        target_kind=string, target_key=string, requested_at=_TIMESTAMP
    )
    return {name: pa.schema(fields) for name, fields in schemas.items()}


SCHEMAS = _build_schemas()


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all stored and landing tables. Omitted tables are empty; omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        decimal_columns = {
            field.name for field in schema if pa.types.is_decimal(field.type)
        }
        rows = [
            {
                k: Decimal(str(v)) if k in decimal_columns and v is not None else v
                for k, v in row.items()
            }
            for row in tables.get(name, ())
        ]
        assert all(set(row) <= set(schema.names) for row in rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> Rows:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named portable SQL query in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(portable_sql(name)).to_arrow_table().to_pandas()


def read_detections(data_dir: str) -> pd.DataFrame:
    """Return all detections with their sample, contig and family."""
    detections = query(data_dir, "detections").astype({"rpkm": float})
    family = detections["predicted_taxonomy"].str.split(";").str[6].fillna("")
    return detections.assign(family=family.replace("", "Unclassified"))


def profiles(data_dir: str, column: str) -> pd.DataFrame:
    """Return dense Hellinger profiles: one row per sample name, one column per `column` value."""
    totals = read_detections(data_dir).pivot_table(
        "rpkm", "sample_name", column, "sum", fill_value=0
    )
    return totals.div(totals.sum(axis=1), axis=0) ** 0.5


def build_study_tables(
    counts: np.ndarray, is_case: Iterable[bool], studies: Iterable
) -> dict[str, Rows]:
    """Build tables using a sample-by-vOTU matrix as both read count and RPKM, at full coverage."""
    cohorts = (CASE if case else CONTROL for case in is_case)
    samples = [
        dict(
            sample_id=i,
            sample_name=f"s{i:03}",
            cohort_type=cohort,
            study_accession=study,
        )
        for i, (cohort, study) in enumerate(zip(cohorts, studies))
    ]
    votus = [
        dict(
            votu_id=j,
            contig_id=f"c{j:03}",
            predicted_taxonomy=f"Viruses;r;k;p;c;o;family{j}",
        )
        for j in range(counts.shape[1])
    ]
    facts = [
        dict(
            sample_id=i, votu_id=j, covered_fraction=1, raw_read_count=count, rpkm=count
        )
        for (i, j), count in np.ndenumerate(counts)
        if count
    ]
    return dict(dim_samples=samples, dim_viral_taxonomy=votus, fact_votu_metrics=facts)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting `columns` first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
