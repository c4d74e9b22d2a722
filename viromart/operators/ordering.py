"""Row numbers, running aggregates and ranks that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from viromart.operators.joins import lookup
from viromart.session import materialize

_RANGE_ID_COLUMN = "_slice"


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, sorted by ``order``, which should be unique.

    Each range partition numbers its own rows, and only one offset per partition is exchanged.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        partitioned.withColumns(
            {
                _RANGE_ID_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed.groupBy(_RANGE_ID_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (
        partition_stats[-1][_RANGE_ID_COLUMN] + 1 if partition_stats else 1
    )
    for partition_id, min_id, count in partition_stats:
        offsets[partition_id] = start - min_id
        start += count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(_RANGE_ID_COLUMN)]
    return indexed.withColumn(output_col, col(output_col) + offset).drop(
        _RANGE_ID_COLUMN
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the running sum of the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count_before() -> RunningAggregate:
    return sum_before(lit(1))


def min_before(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value of the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.min, least)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value of the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Running aggregates over groups of any size.

    The rows are split into range partitions of about equal size, so a skewed group spans many
    tasks. Each partition evaluates its own window and merges in the carry-over from the group's
    preceding partitions. Group columns must not be null, and ``order`` must be unique within a
    group.
    """

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[Column | str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ) -> RangePartitionedWindow:
        # Range bounds come from a random sample, so materialise to keep the partition ids stable.
        partitioned = df.repartitionByRange(*group_cols, *order).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
        return cls(materialize(partitioned), tuple(group_cols), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_RANGE_ID_COLUMN)

    def with_running(self, **columns: RunningAggregate) -> RangePartitionedWindow:
        """Add one column per aggregate over a group's preceding rows, excluding the current row."""
        key = [*self.group, _RANGE_ID_COLUMN]
        frame = (Window.unboundedPreceding, -1)
        preceding_partitions = (
            Window.partitionBy(*self.group)
            .orderBy(_RANGE_ID_COLUMN)
            .rowsBetween(*frame)
        )
        preceding_rows = (
            Window.partitionBy(*key).orderBy(*self.order).rowsBetween(*frame)
        )

        partition_totals = self.sliced.groupBy(*key).agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        carry_over_cols = [
            spec.aggregate(name).over(preceding_partitions).alias(name)
            for name, spec in columns.items()
        ]
        # Only a partition's first group can start earlier, so this has at most one row per partition.
        carry_over = (
            partition_totals.withColumn("_carried", struct(*carry_over_cols))
            .withColumn("_slices", F.count("*").over(preceding_partitions))
            .where(col("_slices") > 0)
            .select(*key, "_carried")
        )
        running_cols = {
            name: spec.combine(
                col("_carried")[name], spec.aggregate(spec.value).over(preceding_rows)
            )
            for name, spec in columns.items()
        }
        joined = self.sliced.join(broadcast(carry_over), key, "left")
        return replace(self, sliced=joined.withColumns(running_cols).drop("_carried"))


def with_running(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``df``; see :class:`RangePartitionedWindow`."""
    return RangePartitionedWindow.of(df, group_cols, order).with_running(**columns).rows


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, as a double.

    Spark's built-in ``median`` keeps all distinct values of a group in the memory of one task.
    """
    value_counts = (
        df.where(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_equal"))
    )
    window = RangePartitionedWindow.of(value_counts, group_cols, [value_col])
    group_sizes = window.rows.groupBy(*group_cols).agg(F.sum("_equal").alias("_size"))
    cumulative = lookup(
        window.with_running(_lower=sum_before("_equal")).rows, group_sizes, group_cols
    )
    middle_values = cumulative.where(
        "2 * _lower <= _size AND 2 * (_lower + _equal) >= _size"
    )
    return middle_values.groupBy(*group_cols).agg(
        avg(value_col).cast("double").alias(output_col)
    )


def _filter_by_dense_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col)))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the rows with each group's ``n`` highest values, with the dense rank as ``rank_col``.

    Each partition first keeps its local top ``n``, which Spark does before the shuffle. Only those
    rows' distinct values are ranked per group, so neither a skewed group nor a large number of ties
    ends up in one task. Group and value columns must not be null.
    """
    with_partition_id = df.withColumn(_RANGE_ID_COLUMN, spark_partition_id())
    local_top_n = _filter_by_dense_rank(
        with_partition_id, [*group_cols, _RANGE_ID_COLUMN], value_col, n, rank_col
    )
    candidates = materialize(local_top_n.drop(_RANGE_ID_COLUMN, rank_col))
    ranks = _filter_by_dense_rank(
        candidates.select(*group_cols, value_col).distinct(),
        group_cols,
        value_col,
        n,
        rank_col,
    )
    return lookup(
        candidates,
        ranks.withColumn(rank_col, col(rank_col).cast("bigint")),
        [*group_cols, value_col],
    )
