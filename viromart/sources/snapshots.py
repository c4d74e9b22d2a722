"""Atomic multi-table commits for plain Parquet tables.

Data files are immutable and never deleted. A job writes new folders in a :class:`Transaction`, then
commits one small JSON metadata file, ``_versions/<number>.json``, that lists every table's paths.
Readers load the highest version, so they see either all of a job's writes or none of them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from viromart.session import run_concurrently, configure_session
from viromart.sources import filesystem

VERSIONS_FOLDER = "_versions"

# Column holding the path of each row's data file.
FILE_COLUMN = "_file"

_BRANCHED_FROM_KEY = "branched_from"


class ConcurrentUpdateError(RuntimeError):
    """Another job committed to the same location first. Nothing was changed; retry the job."""


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and sort order applied to every write of a table, as SQL expressions.

    ``folders`` defines the partition columns. Files are range-partitioned and sorted by ``order``.
    """

    folders: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the DDL schema and the paths of the Parquet files or folders."""

    schema: str
    paths: tuple[str, ...] = ()
    layout: TableLayout = field(default_factory=TableLayout)


@dataclass
class Snapshot:
    """One version of the tables at a location. Version 0 means nothing has been committed."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        """Load the latest committed version. Later commits do not affect the returned snapshot."""
        configure_session(spark)
        location = filesystem.qualify_path(spark, location)
        version_file = filesystem.last_glob_match(
            spark, f"{location}/{VERSIONS_FOLDER}/*.json"
        )
        if version_file is None:
            return cls(spark, location)
        metadata = json.loads(
            filesystem.read_text(spark, f"{location}/{VERSIONS_FOLDER}/{version_file}")
        )
        tables = {
            table: StoredTable(
                entry["schema"],
                tuple(
                    path if "://" in path else f"{location}/{path}"
                    for path in entry["paths"]
                ),
                TableLayout(**entry.get("layout", {})),
            )
            for table, entry in metadata["tables"].items()
        }
        return cls(spark, location, metadata["version"], tables, metadata["properties"])

    def read(self, table: str) -> DataFrame:
        return self._scan(table, self.tables[table].paths)

    def read_folders(
        self, table: str, partition_column: str, values: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`read`, but prune partitions whose ``partition_column`` is not in ``values``.

        The table may not be partitioned by that column, so callers must still filter the rows.
        """
        stored_table = self.tables[table]
        if (
            partition_column not in stored_table.layout.folders
            or not stored_table.paths
        ):
            return self.read(table)
        partition_value = regexp_extract(
            "_metadata.file_path", f".*/{partition_column}=([^/]*)/", 1
        )
        return self.read(table).where(partition_value.isin(*values))

    def locate(self, table: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys``, with ``FILE_COLUMN`` added."""
        if not self.tables[table].paths:
            return self.read(table).withColumn(FILE_COLUMN, lit(None).cast("string"))
        df = self.read(table).withColumn(FILE_COLUMN, col("_metadata.file_path"))
        # Sorted files cover narrow key ranges, so a range filter enables Parquet data skipping.
        for name in sorted(set(keys.columns) & set(self.tables[table].layout.order)):
            min_key, max_key = keys.agg(F.min(name), F.max(name)).first()
            df = df.where(col(name).between(min_key, max_key))
        return df

    def read_unshared(self, table: str, other: Snapshot) -> DataFrame:
        """Read the files not referenced by ``other``. Only their rows can differ from ``other``."""
        return self._scan(table, sorted(self._files(table) - other._files(table)))

    def draft(self, location: str | None = None) -> Transaction:
        """Begin a transaction for the next version, or for a new branch at another ``location``.

        A branch is a zero-copy clone that shares the files of unchanged tables with this snapshot.
        It never overwrites existing tables at the target location.
        """
        target, properties = self, dict(self.properties)
        if (
            location is not None
            and filesystem.qualify_path(self.spark, location) != self.location
        ):
            target = Snapshot.latest(self.spark, location)
            if target.version:
                raise FileExistsError(f"{location} holds other tables already.")
            properties[_BRANCHED_FROM_KEY] = self.location
        return Transaction(
            self.spark,
            target.location,
            target.version + 1,
            dict(self.tables),
            properties,
        )

    def branch_at(self, location: str) -> Snapshot | None:
        """Return the latest snapshot at ``location`` if it was branched from here, else None."""
        branch = Snapshot.latest(self.spark, location)
        return (
            branch
            if branch.properties.get(_BRANCHED_FROM_KEY) == self.location
            else None
        )

    def _files(self, table: str) -> set[str]:
        return {filesystem.from_uri(uri) for uri in self.read(table).inputFiles()}

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = self.tables[table].schema
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers."""

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Overwrite the table with ``df``, keeping its current layout unless a new one is given."""
        current_layout = (
            self.tables[table].layout if table in self.tables else TableLayout()
        )
        self._add(
            table, StoredTable(df.schema.toDDL(), (), layout or current_layout), df
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating it if needed. Existing files are not read."""
        self._add(table, self.tables.get(table) or StoredTable(df.schema.toDDL()), df)

    def rewrite(
        self, table: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files that contain any of ``keys`` by applying ``transform`` to their rows.

        Other files are left in place, and only their key columns are read. The file lookup is
        skipped if ``keys`` already has ``FILE_COLUMN`` from :meth:`locate`.
        """
        files = self._files(table)
        matched_files = self._files_holding(table, keys) if files else set()
        if not matched_files <= files:
            raise RuntimeError(
                f"Cannot tell which files of {table} these are: {matched_files - files}"
            )
        stored_table = self.tables[table]
        base_table = (
            replace(stored_table, paths=tuple(sorted(files - matched_files)))
            if matched_files
            else stored_table
        )
        self._add(
            table, base_table, transform(self._scan(table, sorted(matched_files)))
        )

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``, using all of its columns as the join key."""
        self.rewrite(table, keys, lambda df: df.join(keys, keys.columns, "left_anti"))

    def exchange(self, table: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys`` and insert ``df`` in a single write."""
        self.rewrite(
            table,
            keys,
            lambda existing: existing.join(keys, keys.columns, "left_anti").unionByName(
                df
            ),
        )

    def publish(self) -> Snapshot:
        """Commit the transaction, making all of its writes visible atomically."""
        prefix = f"{self.location}/"
        tables = {
            name: asdict(table)
            | {"paths": [path.removeprefix(prefix) for path in table.paths]}
            for name, table in self.tables.items()
        }
        metadata = {
            "version": self.version,
            "tables": tables,
            "properties": self.properties,
        }
        path = f"{prefix}{VERSIONS_FOLDER}/{self.version:012d}.json"
        try:
            filesystem.create_text_atomically(
                self.spark, path, json.dumps(metadata, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{path} was published by another job"
            ) from error
        tables = dict(self.tables)
        properties = dict(self.properties)
        return Snapshot(self.spark, self.location, self.version, tables, properties)

    def _files_holding(self, table: str, keys: DataFrame) -> set[str]:
        if FILE_COLUMN not in keys.columns:
            keys = self.locate(table, keys).join(keys, keys.columns, "left_semi")
        return {
            filesystem.from_uri(uri)
            for (uri,) in keys.select(FILE_COLUMN).distinct().collect()
        }

    def _add(self, table: str, base_table: StoredTable, df: DataFrame) -> None:
        """Write ``df`` to a new folder and register the table as ``base_table`` plus that folder."""
        partitions = base_table.layout.folders
        sort_order = base_table.layout.order
        df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in partitions.items())
        )
        if sort_order:
            sort_keys = {
                f"_order_{i}": F.expr(expr) for i, expr in enumerate(sort_order)
            }
            partitioned_df = df.withColumns(sort_keys).repartitionByRange(
                *partitions, *sort_keys
            )
            df = partitioned_df.sortWithinPartitions(*partitions, *sort_keys).drop(
                *sort_keys
            )
        path = f"{self.location}/{table}/v{self.version}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partitions).parquet(path)
        self.tables[table] = replace(base_table, paths=(*base_table.paths, path))


def publish_tables(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> Snapshot:
    """Overwrite ``tables`` concurrently and commit them in a single transaction."""
    txn = Snapshot.latest(spark, location).draft()
    run_concurrently(
        spark, *(partial(txn.replace, name, df) for name, df in tables.items())
    )
    return txn.publish()
