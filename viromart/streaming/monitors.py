"""Delivery monitors for coverage volume, latency and missing files.

Both monitors keep one row of streaming state per file, regardless of its line count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from viromart.functions import cells
from viromart.session import materialize
from viromart.sources.formats import COVERAGE, MANIFEST
from viromart.sources.landing import read_lines
from viromart.sources.snapshots import Transaction
from viromart.streaming.replay import DEFAULT_BATCHES, replay
from viromart.streaming.sink import create_table_if_not_exists, versioned_sink

# Lateness thresholds, measured from production time for lines and from manifest arrival for files.
LINE_DEADLINE = timedelta(hours=24)
FILE_DEADLINE = timedelta(hours=48)

_SECOND = timedelta(seconds=1)
_DAY = timedelta(days=1)


def maintain_delivery_counts(coverage: DataFrame, location: str) -> DataStreamWriter:
    """Maintain ``daily_counts``: coverage line counts, file counts and delays by UTC production day."""
    file_key = ["produced_day", "run_id", "file_sample"]
    delay_micros = unix_micros("received_at") - unix_micros("produced_at")
    produced_day = date_from_unix_date(
        _floor_to_unit(_DAY, unix_micros("produced_at")).cast("int")
    )
    file_stats = (
        coverage.withColumn("produced_day", produced_day)
        .groupBy(*file_key)
        .agg(
            count("*").alias("lines"),
            count_if(delay_micros > _to_micros(LINE_DEADLINE)).alias("late_lines"),
            F.max(_floor_to_unit(_SECOND, delay_micros)).alias("max_delay_seconds"),
        )
    )

    def aggregate_by_day(stats_df: DataFrame) -> DataFrame:
        return stats_df.groupBy("produced_day").agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("file_count"),
            F.sum("late_lines").alias("late_lines"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(batch_df)
        txn.exchange("files", updates.select(*file_key), updates)
        txn.replace("daily_counts", aggregate_by_day(txn.read("files")))

    create_table_if_not_exists(location, "files", file_stats)
    create_table_if_not_exists(location, "daily_counts", aggregate_by_day(file_stats))
    return versioned_sink(file_stats, location, process_batch)


def maintain_coverage_status(
    manifest: DataFrame, coverage: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain ``statuses``: whether each manifest sample's coverage is missing, late or on time.

    Uses a union and aggregation, as a stream-stream join would keep every line in state forever.
    """
    file_key = ["run_id", "sample_name"]
    manifest_events = manifest.selectExpr(
        "run_id",
        f"{cells.present('sample_name')} AS sample_name",
        "received_at AS listed_at",
    ).dropna()
    coverage_events = coverage.selectExpr(
        "run_id", "file_sample AS sample_name", "received_at AS covered_at"
    )
    file_stats = (
        manifest_events.unionByName(coverage_events, allowMissingColumns=True)
        .groupBy(*file_key)
        .agg(
            count("covered_at").alias("coverage_lines"),
            F.min("listed_at").alias("listed_at"),
            F.min("covered_at").alias("covered_at"),
        )
    )

    def compute_statuses(stats_df: DataFrame) -> DataFrame:
        wait_seconds = _floor_to_unit(
            _SECOND, unix_micros("covered_at") - unix_micros("listed_at")
        )
        status = when(wait_seconds.isNull(), "missing").when(
            wait_seconds > FILE_DEADLINE // _SECOND, "late"
        )
        return stats_df.where(isnotnull("listed_at")).select(
            *file_key,
            "coverage_lines",
            wait_seconds.alias("wait_seconds"),
            status.otherwise("on_time").alias("status"),
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(compute_statuses(batch_df))
        txn.exchange("statuses", updates.select(*file_key), updates)

    create_table_if_not_exists(location, "statuses", compute_statuses(file_stats))
    return versioned_sink(file_stats, location, process_batch)


def stream_delivery_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the landed coverage and return the final counts per production day."""
    coverage = read_lines(spark, folder, [COVERAGE])[COVERAGE]
    coverage_events = coverage.select(
        "run_id", "file_sample", "produced_at", "received_at"
    )
    return replay(maintain_delivery_counts, [coverage_events], output, batches).read(
        "daily_counts"
    )


def stream_missing_coverage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the landed manifests and coverage and return each manifest sample's final status."""
    lines = read_lines(spark, folder, [MANIFEST, COVERAGE])
    tables = [
        lines[MANIFEST].select("run_id", "sample_name", "received_at"),
        lines[COVERAGE].select("run_id", "file_sample", "received_at"),
    ]
    return replay(maintain_coverage_status, tables, output, batches).read("statuses")


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_to_unit(unit: timedelta, micros: Column) -> Column:
    """Convert microseconds to whole units, rounding toward negative infinity."""
    unit_micros = lit(_to_micros(unit))
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)
