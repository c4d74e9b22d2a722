"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from viromart.session import get_parallelism


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a derived lookup ``table`` with one row per key, tolerating key skew.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partitions.
    Skew join optimisation only applies when both sides come directly from a shuffle, which is not
    the case for a table that was just grouped or joined on the same key. ``coalesce`` makes the
    planner discard that partitioning, and costs nothing when the table is broadcast.
    """
    coalesced = table.coalesce(get_parallelism(rows.sparkSession))
    return rows.join(coalesced, key if isinstance(key, str) else list(key), how)


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Group columns must not be null.

    Aggregates and joins back, because a window would process an entire group in one task.
    """
    return lookup(rows, rows.groupBy(*group_cols).agg(*aggregates), group_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def spread(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` before a step that is expensive relative to its input size.

    Adaptive query execution sizes partitions by input and would coalesce these into a few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *key)
