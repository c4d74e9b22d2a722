"""Token counting with a persistent cache keyed by content digest, so each text is encoded once.

The cache is an append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by tokenizer
version. Concurrent runs that miss on the same text both write its count, which is harmless because
the cache is deduplicated on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from viromart.llm.tokenizer import Tokenizer
from viromart.operators.joins import lookup
from viromart.session import materialize, release, create_scratch_folder
from viromart.sources import filesystem

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` of the full text for every input row.

    A null text is treated as empty. Distinct texts missing from the cache are encoded and appended
    to it before this function returns. If ``cache_dir`` is not given, a new temporary cache is
    created that lasts for the Spark application.
    """
    spark = documents.sparkSession
    cache_path = f"{cache_dir or create_scratch_folder(spark, 'token-counts')}/tokenizer={tokenizer.version}"
    content = tokenizer.normalised(col("text"))
    hashed_df = documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        unhex(sha2(content, 256)).alias("digest"),
        content.alias("content"),
    )
    keys_df = materialize(hashed_df.drop("content"))

    # Pick one representative row per missing digest. Adding its id hash to the join key avoids skew
    # when a text has many duplicates.
    doc_id_hash = xxhash64("doc_id")
    representatives_df = keys_df.groupBy("digest").agg(
        F.min(doc_id_hash).alias("holder")
    )
    misses_df = materialize(
        representatives_df.join(
            _read_cached_counts(spark, cache_path), "digest", "left_anti"
        )
    )
    if not misses_df.isEmpty():
        candidates_df = hashed_df.select(
            "digest", doc_id_hash.alias("holder"), "content"
        )
        uncached_df = candidates_df.join(misses_df, ["digest", "holder"], "left_semi")
        deduplicated_df = uncached_df.dropDuplicates(["digest", "holder"])
        counts_df = deduplicated_df.select(
            "digest", tokenizer.count("content").alias("n_tokens")
        )
        counts_df.write.mode("append").parquet(cache_path)
    release(misses_df)

    cached_counts_df = _read_cached_counts(spark, cache_path).dropDuplicates(["digest"])
    return lookup(keys_df, cached_counts_df, "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if filesystem.exists(spark, cache_path) else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
