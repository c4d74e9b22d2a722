"""Readers for the landing area, which stages deliveries and requests as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viromart.session import configure_session
from viromart.sources.formats import COVERAGE, FILE_KINDS, FileKind

# Landed lines by file kind: the ``LINE_KEY`` columns, followed by the raw cell values.
LinesByKind = dict[FileKind, DataFrame]


def _read_landing_table(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    configure_session(spark)
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def read_lines(
    spark: SparkSession, folder: str, kinds: Sequence[FileKind] = FILE_KINDS
) -> LinesByKind:
    """Read the landed data lines for each file kind, including their ``received_at`` timestamps."""
    lines = {}
    for kind in kinds:
        columns_ddl = ", ".join(f"{name} string" for name in kind.columns)
        schema = f"run_id bigint, line_no bigint, received_at timestamp, {columns_ddl}"
        if kind is COVERAGE:
            schema += ", sample_name string, produced_at timestamp"
            df = _read_landing_table(spark, folder, kind.table, schema)
            lines[kind] = df.withColumnRenamed("sample_name", "file_sample")
        else:
            df = _read_landing_table(spark, folder, kind.table, schema)
            lines[kind] = df.withColumn("file_sample", lit(""))
    return lines


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the runs that were landed as unparsed text, one row per line of each file."""
    schema = "run_id bigint, file_path string, line_no bigint, line_text string"
    return _read_landing_table(spark, folder, "raw_file_lines", schema)


def read_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the mapping from sample name to read archive accession."""
    return _read_landing_table(
        spark, folder, "accession_map", "sample_name string, read_accession string"
    )


def read_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delete requests submitted by curators."""
    return _read_landing_table(
        spark, folder, "delete_requests", "target_kind string, target_key string"
    )
