"""Exact distinct counts for many labels at once, using bitsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, posexplode

from viromart.operators.joins import lookup
from viromart.operators.ordering import add_global_row_number

_WORD_BITS = 64


def count_distinct_per_label(
    df: DataFrame, labels_df: DataFrame, group: str, holder: str, item: str, name: str
) -> DataFrame:
    """Count, per group and label, the distinct ``holder`` values that have an item with that label.

    The count is returned in column ``name``. ``labels_df`` has the ``item`` column and the columns
    that make up a label. Labels are packed into 64-bit words, so each holder is shuffled as a few
    words instead of one row per label.
    """
    label_cols = [column for column in labels_df.columns if column != item]
    label_ids_df = add_global_row_number(
        labels_df.select(*label_cols).distinct(), label_cols, "number", start=0
    )
    item_bitsets_df = (
        labels_df.join(label_ids_df, label_cols)
        .groupBy(item, expr(f"number div {_WORD_BITS} AS word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(number % {_WORD_BITS}))) AS bits"))
    )
    bit_counts_sql = ", ".join(
        f"sum(bit_get(bits, {bit}))" for bit in range(_WORD_BITS)
    )
    return (
        lookup(df, item_bitsets_df, item)
        .groupBy(group, holder, "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(group, "word")
        .agg(expr(f"array({bit_counts_sql}) AS counts"))
        .select(group, "word", posexplode("counts").alias("bit", name))
        .where(col(name) > 0)
        .withColumn("number", col("word") * _WORD_BITS + col("bit"))
        .join(label_ids_df, "number")
        .select(group, *label_cols, name)
    )
