"""False discovery rate (FDR) control that scales to any number of hypothesis tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, least, lit

from viromart.operators.ordering import RangePartitionedWindow, count_before, min_before


def with_q_values(tests: DataFrame, key: str) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of the non-null ``p_value`` column."""
    single_family_df = tests.withColumn("_family", lit(0))
    descending_window = RangePartitionedWindow.of(
        single_family_df, ["_family"], [desc("p_value"), key]
    )
    num_tests = descending_window.rows.count()
    scaled_p_value = col("p_value") * num_tests / (num_tests - col("_larger"))
    ranked = descending_window.with_running(_larger=count_before())
    with_running_min = ranked.with_running(_bound=min_before(scaled_p_value))
    return with_running_min.rows.select(
        *tests.columns, least(scaled_p_value, "_bound").alias("q_value")
    )
