"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated.
2. Documents whose signatures match in a band are assigned to the same LSH bucket.
3. Each bucket member is compared with the bucket's centre using exact Jaccard similarity.
   This connects a duplicate group of any size with about one comparison per member.
4. Buckets that still span multiple groups may contain undetected matches. An exact prefix
   filter over their members finds those matches without an all-pairs comparison.

Two similar documents that share a band therefore end up in the same group, for any bucket size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    first,
    isnotnull,
    isnull,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from viromart.llm import texts as tx
from viromart.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from viromart.llm.texts import RaggedArray
from viromart.operators.components import connected_components
from viromart.operators.joins import lookup
from viromart.session import materialize, materialize_result

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of at least ``percent``.

    With the default bands, the false negative rate (no band in common) is at most about 1 in
    300,000 for a pair at exactly 80% similarity, and 1 in 400 million for a pair at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6

    def is_reached(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A component's id is its smallest document id, and that document is marked as kept. Null texts
    and texts without words never match. Rows with the same id are treated as one document, with the
    matches of all its texts and the largest shingle count. Rows with a null id are ignored.
    """
    docs = documents.select(col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    return materialize_result(
        documents.sparkSession, lambda: _assign_components(docs, similarity)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per near-duplicate component, plus all rows with a null id.

    If several rows have the kept id, the one whose text sorts last is retained. Ties are broken by
    a hash of the other columns, so the result is deterministic across reruns and task retries.
    """
    kept_ids = (
        find_near_duplicates(documents, similarity).where("kept").select("doc_id")
    )
    keyed_rows = documents.where(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    max_text_row = max_by("row", struct("row.text", tiebreaker))
    one_per_id = keyed_rows.groupBy("doc_id").agg(max_text_row.alias("row"))
    deduplicated = one_per_id.join(kept_ids, "doc_id", "left_semi").select("row.*")
    return deduplicated.union(documents.where(isnull("doc_id")))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with_sketch = docs.select("id", _minhash_sketch("text", similarity).alias("sketch"))
    sketches = materialize(with_sketch.select("id", "sketch.*"))
    distinct_sets = materialize(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            first("buckets").alias("buckets"),
            count("*").alias("rows"),
        )
    )
    canonical_ids = distinct_sets.where("rows > 1").select(
        "digest", col("id").alias("original")
    )
    duplicate_edges = sketches.join(canonical_ids, "digest").select("id", "original")

    members = materialize(_find_shared_buckets(distinct_sets))
    texts = materialize(
        docs.join(materialize(members.select("id").distinct()), "id", "left_semi")
    )
    groups = connected_components(
        _verify_candidate_pairs(_pairs_with_centres(members), texts, similarity)
    )

    unresolved = materialize(
        texts.join(_find_unresolved_members(members, groups), "id")
    )
    cross_edges = _verify_candidate_pairs(
        _find_cross_group_candidates(unresolved, similarity), unresolved, similarity
    )
    components = connected_components(duplicate_edges.union(groups).union(cross_edges))

    shingle_counts = sketches.groupBy(col("id").alias("node")).agg(
        F.max("size").alias("n_shingles")
    )
    return shingle_counts.join(components, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("component", "node").alias("component_id"),
        isnull("component").alias("kept"),
    )


def _minhash_sketch(text: str, similarity: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_rows
        )
        band_keys = compute_band_keys(signatures, similarity.bands)
        return tx.make_struct_array(
            size=shingle_sets.lengths,
            digest=pa.array(
                [hashlib.sha256(row).digest()[:16] for row in shingle_sets.rows()]
            ),
            buckets=RaggedArray(
                band_keys.ravel(), similarity.bands * np.arange(len(texts) + 1)
            ).to_arrow(),
        )

    return tx.map_texts(
        text, compute_sketches, "size long, digest binary, buckets array<long>"
    )


def _shingle_hashes(text: str, similarity: SimilarityConfig) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        return RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_arrow()

    return tx.map_texts(text, hash_shingles, "array<long>")


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return ``id``, ``bucket`` and bucket size (``crowd``) for buckets with multiple documents."""
    doc_buckets = distinct_sets.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        doc_buckets.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    return lookup(doc_buckets, bucket_sizes, "bucket")


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its buckets' centres: the members with the most collisions overall.

    The original of many edited copies shares buckets with all of them, so they get the same centre.
    """
    collision_count = F.sum(col("crowd") - 1).over(Window.partitionBy("id"))
    centres = (
        members.withColumn("company", collision_count)
        .groupBy("bucket")
        .agg(min_by("id", struct(-col("company"), "id")).alias("other"))
    )
    return (
        lookup(members, centres, "bucket")
        .where("id != other")
        .select("id", "other")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``id``, ``other``) pairs whose exact Jaccard similarity meets the threshold.

    The join carries texts rather than shingle sets, which would be over twice as large.
    """

    def iter_shingle_sets(batch: pa.Array) -> Iterator[np.ndarray]:
        for chunk in tx.iter_slices(batch):
            yield from compute_shingle_sets(chunk, similarity.shingle_words).rows()

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pair_counts = [
            (
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set),
                len(right_set),
            )
            for left_set, right_set in zip(
                iter_shingle_sets(left), iter_shingle_sets(right)
            )
        ]
        overlap, size, other_size = np.transpose(pair_counts)
        return pa.array(
            (overlap > 0) & similarity.is_reached(overlap, size, other_size)
        )

    texts = texts.select("id", "text")
    text_pairs = pairs.join(texts, "id").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.where(is_similar("text", "other_text")).select("id", "other")


def _find_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``id`` and ``group`` for members of buckets that may contain undetected matches."""
    # Skip buckets of size two: their only pair has already been verified.
    large_buckets = members.where("crowd > 2").join(
        groups.toDF("id", "group"), "id", "left"
    )
    member_groups = large_buckets.select(
        "id", "bucket", coalesce("group", "id").alias("group")
    )
    multi_group_buckets = (
        member_groups.groupBy("bucket").agg(_spans_groups()).where("spans_groups")
    )
    return (
        lookup(member_groups, multi_group_buckets, "bucket")
        .select("id", "group")
        .distinct()
    )


def _spans_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("spans_groups")


def _find_cross_group_candidates(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-group candidate pairs by prefix filtering, with no false negatives.

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by the suffix
    starting at their first common shingle, so that shingle must be in both prefixes. Documents that
    only share a passage have enough rarer shingles of their own to be pruned before the self-join.
    """
    shingle_sets = unresolved.select(
        "id",
        xxhash64("text").alias("version"),
        "group",
        _shingle_hashes("text", similarity).alias("set"),
    )
    doc_shingles = shingle_sets.select(
        "id",
        "version",
        "group",
        F.size("set").cast("long").alias("size"),
        explode_outer("set"),
    ).withColumnRenamed("col", "shingle")
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), _spans_groups()
    )
    frequency_window = Window.partitionBy("id", "version").orderBy(
        desc("frequency"), "shingle"
    )
    prefixes = materialize(
        lookup(doc_shingles, shingle_stats.where("spans_groups"), "shingle")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where(100 * col("rest") >= similarity.percent * col("size"))
        .select("id", "shingle", "group", "size", "rest")
    )

    # Deduplicate on the filter columns before the self-join to avoid pairing up every copy.
    key_cols = ["shingle", "group", "size", "rest"]
    other_key_cols = ["shingle", "other_group", "other_size", "other_rest"]
    distinct_keys = prefixes.select(*key_cols).distinct()
    size = col("size")
    other_size = col("other_size")
    smaller_side = distinct_keys.where(similarity.is_reached(col("rest"), size, size))
    matches = smaller_side.join(distinct_keys.toDF(*other_key_cols), "shingle").where(
        (col("group") != col("other_group"))
        & (struct("size", "group") < struct("other_size", "other_group"))
        & similarity.is_reached(least("rest", "other_rest"), size, other_size)
    )
    pairs = matches.join(prefixes, key_cols).join(
        prefixes.toDF("other", *other_key_cols), other_key_cols
    )
    return pairs.select("id", "other").distinct()
