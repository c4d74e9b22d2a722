"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

from viromart.session import DEFAULT_SETTINGS, configure_session

CORPUS_SETTINGS = DEFAULT_SETTINGS | {
    # Documents are long, so cap batches by size in bytes and use fewer rows than the default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long documents and read ``<data_dir>/<name>.parquet``."""
    configure_session(spark, CORPUS_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_texts(
    examples_df: DataFrame, label_counts: Mapping[object, int], per_label: int
) -> DataFrame:
    """Deterministically sample up to ``per_label`` distinct ``text`` values for each ``label``.

    ``label_counts`` maps each label to its row count. It is used to downsample during the scan, so
    that little more than the final sample is shuffled.
    """
    if not label_counts:
        return examples_df.select("label", "text").limit(0)
    label_count = create_map(*map(lit, chain.from_iterable(label_counts.items())))[
        col("label")
    ]
    downsampled_df = examples_df.where(uniform("text") * label_count < 1.25 * per_label)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform("text"))
    )
    distinct_df = downsampled_df.select("label", "text").distinct()
    return (
        distinct_df.withColumn("place", row_number)
        .where(col("place") <= per_label)
        .drop("place")
    )
