"""Replay historical data through a streaming job to bootstrap or backfill its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from viromart.operators.joins import union_all
from viromart.session import run_concurrently, new_output_path, create_scratch_folder
from viromart.sources import filesystem
from viromart.sources.snapshots import Snapshot

DEFAULT_BATCHES = 3


def replay(
    build_writer: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    output: str | None,
    batches: int = DEFAULT_BATCHES,
    arrival: Column | None = None,
) -> Snapshot:
    """Stream ``tables`` through ``build_writer(*streams, location)`` and return the final snapshot.

    Rows are delivered as files in roughly equal ``batches``, ordered by ``arrival`` (default:
    ``received_at``). The query stops before the last batch and restarts from its checkpoint.
    """
    spark = tables[0].sparkSession
    location = output or new_output_path(spark, "stream")
    if Snapshot.latest(spark, location).version:
        raise FileExistsError(
            f"{location} has been fed already; a replay would count rows twice."
        )

    arrival = unix_micros("received_at") if arrival is None else arrival
    arrivals = union_all(df.select(arrival.alias("arrival")) for df in tables)
    upper_bounds = arrivals.approxQuantile(
        "arrival", [(i + 1) / batches for i in range(batches)], 0.01
    )
    batch_id_expr = sum(
        ((arrival > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )

    sources = run_concurrently(
        spark, *(partial(_ReplaySource, df, batch_id_expr) for df in tables)
    )
    writer = build_writer(*(source.stream for source in sources), location)

    def deliver_batch(batch_id: int) -> None:
        for source in sources:
            source.deliver(batch_id)

    query = writer.start()
    try:
        for batch_id in range(batches - 1):
            deliver_batch(batch_id)
            # Wait twice: the first call can return on a file listing taken just before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    deliver_batch(batches - 1)
    writer.trigger(availableNow=True).start().awaitTermination()
    return Snapshot.latest(spark, location)


class _ReplaySource:
    """A file stream source that stages a DataFrame partitioned by batch and delivers each on demand."""

    def __init__(self, df: DataFrame, batch_id_expr: Column):
        self._spark = df.sparkSession
        self._waiting = create_scratch_folder(self._spark, "waiting")
        self._inbox = create_scratch_folder(self._spark, "inbox")
        batched_df = df.withColumn("batch", batch_id_expr)
        batched_df.write.mode("append").partitionBy("batch").parquet(self._waiting)
        reader = self._spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self, batch_id: int) -> None:
        partition_path = f"{self._waiting}/batch={batch_id}"
        if filesystem.exists(self._spark, partition_path):
            filesystem.rename(self._spark, partition_path, f"{self._inbox}/{batch_id}")
