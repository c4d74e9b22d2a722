"""An exactly-once sink that commits each micro-batch as one snapshot version."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from viromart.operators.validation import (
    filter_by_reference_keys,
    parse_and_validate_lines,
    good_lines,
    get_reference_keys,
)
from viromart.session import materialize, scratch_scope
from viromart.sources.formats import LINE_KEY, FileKind
from viromart.sources.landing import LinesByKind
from viromart.sources.snapshots import Transaction, Snapshot, StoredTable

QUARANTINE_TABLE = "quarantine"
PROGRESS_FOLDER = "_progress"
_LAST_BATCH_KEY = "last_batch"


def create_table_if_not_exists(
    location: str, table: str, template_df: DataFrame
) -> None:
    """Create an empty table with the schema of ``template_df``, unless it already exists."""
    snapshot = Snapshot.latest(template_df.sparkSession, location)
    if table not in snapshot.tables:
        txn = snapshot.draft()
        txn.tables[table] = StoredTable(template_df.schema.toDDL())
        txn.publish()


def apply_batch_idempotently(
    location: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Commit a batch's writes atomically with its ID, unless the batch was already committed."""
    snapshot = Snapshot.latest(batch_df.sparkSession, location)
    if batch_id <= snapshot.properties.get(_LAST_BATCH_KEY, -1):
        # A replayed batch must still be evaluated so that Spark can rebuild its state store.
        batch_df.write.format("noop").mode("append").save()
        return
    txn = snapshot.draft()
    with scratch_scope(batch_df.sparkSession):
        process_batch(txn, batch_df)
    txn.properties[_LAST_BATCH_KEY] = batch_id
    txn.publish()


def versioned_sink(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return an update-mode writer that applies each micro-batch to the tables at ``location``."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{location}/{PROGRESS_FOLDER}")
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch_idempotently(
                location, process_batch, batch_df, batch_id
            )
        )
    )


@dataclass(frozen=True)
class ChangeLog:
    """An append-only, merge-on-read table, so write cost is proportional to batch size.

    ``resolve`` reduces any subset of the rows to one row per key. It must preserve the schema and
    be independent of row order.
    """

    table: str
    resolve: Callable[[DataFrame], DataFrame]

    def append(self, txn: Transaction, changes: DataFrame) -> None:
        txn.append(self.table, self.resolve(changes))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self.resolve(snapshot.read(self.table))

    def compact(self, snapshot: Snapshot) -> Snapshot:
        """Rewrite the table without superseded rows. Only run this while the stream is stopped."""
        txn = snapshot.draft()
        txn.replace(self.table, self.read(snapshot))
        return txn.publish()


def make_batch_validator(
    kind: FileKind, other_files: LinesByKind
) -> Callable[[Transaction, DataFrame], DataFrame]:
    """Build a function that returns a batch's valid lines, parsed, and quarantines invalid ones.

    Lines are first filtered by the reference keys of the static ``other_files``, which are
    materialized once here and reused for all batches.
    """
    reference_keys = [
        materialize(keys) for keys in get_reference_keys(other_files, kind)
    ]

    def validate_batch(txn: Transaction, batch_df: DataFrame) -> DataFrame:
        accepted_df = filter_by_reference_keys(batch_df, kind, reference_keys)
        parsed_df = parse_and_validate_lines(
            accepted_df.withColumn("written", struct(*kind.columns)), kind
        )
        is_invalid = isnotnull("findings")
        validated_df = materialize(
            parsed_df.withColumn("written", when(is_invalid, col("written")))
        )
        txn.append(
            QUARANTINE_TABLE,
            validated_df.where(is_invalid).select(*LINE_KEY, "written.*", "findings"),
        )
        return good_lines(validated_df).drop("written")

    return validate_batch
