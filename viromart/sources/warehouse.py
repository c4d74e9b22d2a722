"""Create and open warehouses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viromart.schema import FACTS, GENES, QUALITY, SAMPLES, TABLES, TAXONOMY
from viromart.session import new_output_path
from viromart.sources import filesystem
from viromart.sources.snapshots import Transaction, Snapshot, StoredTable

# Partition columns used when clustering the quality and fact tables.
TIER_FOLDER = "tier"
COVERAGE_FOLDER = "well_covered"


@dataclass(frozen=True)
class Warehouse:
    """The five tables of the star schema, read from one consistent snapshot."""

    snapshot: Snapshot

    @property
    def samples(self) -> DataFrame:
        return self.snapshot.read(SAMPLES.name)

    @property
    def quality(self) -> DataFrame:
        return self.snapshot.read(QUALITY.name)

    @property
    def taxonomy(self) -> DataFrame:
        return self.snapshot.read(TAXONOMY.name)

    @property
    def genes(self) -> DataFrame:
        return self.snapshot.read(GENES.name)

    @property
    def facts(self) -> DataFrame:
        return self.snapshot.read(FACTS.name)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, for use in ``spark.sql``."""
        for name in self.snapshot.tables:
            self.snapshot.read(name).createOrReplaceTempView(name)

    def draft(self, output: str | None = None) -> Transaction:
        """Begin a transaction that commits to ``output``.

        By default, a versioned warehouse commits its next version in place. An unversioned folder
        of tables is read-only, so changes go to a new folder under ``spark.checkpoint.dir``.
        """
        if output is None and not self.snapshot.version:
            output = new_output_path(self.snapshot.spark, "warehouse")
        return self.snapshot.draft(output)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a versioned warehouse, or an unversioned folder of ``<table>.parquet`` tables."""
    snapshot = Snapshot.latest(spark, location)
    if not snapshot.version:
        snapshot.tables = {
            table.name: StoredTable(
                table.ddl, (f"{snapshot.location}/{table.name}.parquet",)
            )
            for table in TABLES
        }
    return Warehouse(snapshot)


def open_for_update(
    spark: SparkSession, location: str, output: str | None
) -> Warehouse:
    """Open the base warehouse for a job that commits to ``output``.

    The first such job starts from the warehouse at ``location``. Later jobs continue from the
    branch at ``output``, so that earlier updates are not lost.
    """
    source = open_warehouse(spark, location)
    branch = output and source.snapshot.branch_at(output)
    return Warehouse(branch) if branch else source


def create_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Create the five empty tables with their schemas. Fails if a warehouse already exists."""
    snapshot = Snapshot.latest(spark, location)
    unversioned_paths = (
        f"{snapshot.location}/{table.name}.parquet" for table in TABLES
    )
    if snapshot.version or any(
        filesystem.exists(spark, path) for path in unversioned_paths
    ):
        raise FileExistsError(f"There is a warehouse at {location} already.")
    txn = snapshot.draft()
    txn.tables.update({table.name: StoredTable(table.ddl) for table in TABLES})
    return Warehouse(txn.publish())
