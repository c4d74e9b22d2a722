"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viromart.sources import filesystem

T = TypeVar("T")

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, such as one that casts every column of a row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allow duplicate keys in JSON objects; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure_session(
    spark: SparkSession, settings: Mapping[str, str] = DEFAULT_SETTINGS
) -> None:
    """Apply the settings that the jobs rely on, without overriding values already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="viromart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root, for output with no explicit location."""
    return filesystem.qualify_path(
        spark, f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the checkpoint root that is deleted on application exit."""
    folder = new_output_path(spark, prefix)
    filesystem.create_temp_folder(spark, folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem.remove_temp_folder(spark, folder)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read it back, to survive executor loss.

    This truncates the lineage. Unlike a checkpoint, it allows downstream column pruning and lets
    Spark plan joins from the table's actual size.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "table"), partition_by
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), folder)


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            filesystem.remove_temp_folder(table.sparkSession, folder)


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(
        folder, compression="zstd"
    )
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
