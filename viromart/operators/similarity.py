"""An exact Jaccard similarity self-join that avoids comparing all pairs of sets.

Identical sets are deduplicated, and each remaining set's items are ordered by ascending frequency.
Two sets that meet the threshold must share ``k + 1`` items in their prefixes and therefore, with
the items hashed into ``k`` classes, two items of the same class (the k-wise prefix filter of Wang
et al., SIGMOD 2016). Only sets that share such an item pair, a *signature*, are compared. Frequent
items thus generate candidates only if they could make the sets similar, and ``k`` grows with the
set size, so a very large set is never collected in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from viromart.operators.joins import lookup, spread, with_group_aggregates
from viromart.operators.ordering import RangePartitionedWindow, count_before
from viromart.operators.pairs import hash_block_id, explode_block_ids, salted_block_join
from viromart.session import materialize

# Approximate minimum prefix items per class. Raising it gives fewer candidates but more signatures.
_ITEMS_PER_CLASS = 4

# Sets are intersected in chunks of about this many items.
_ITEMS_PER_CHUNK = 1024

_SET_COLUMNS = ("member", "size", "copies")
_PAIR_COLUMNS = tuple(f"{column}_{side}" for side in "ab" for column in _SET_COLUMNS)


def jaccard_similarity_join(
    set_items: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` items and a Jaccard index >= ``threshold``.

    ``set_items`` has one row per ``member`` (the set id) and ``item``. The result has
    ``member_a < member_b``, ``shared_items`` and ``jaccard``.
    """
    min_jaccard = Fraction(str(threshold))
    if not (0 < min_jaccard <= 1 and min_jaccard * min_size > 1):
        raise ValueError(
            "The threshold and minimum size must imply at least two shared items."
        )

    duplicate_groups = materialize(_group_duplicate_sets(set_items, min_size))
    representatives = duplicate_groups.where("member = leader").select(*_SET_COLUMNS)
    item_window = _rank_shared_items(set_items.join(representatives, "member"))
    ranked_items = item_window.with_running(commoner=count_before()).rows
    candidates = _find_candidate_pairs(
        materialize(_build_signatures(ranked_items, min_jaccard, min_size)), min_jaccard
    )

    self_pair_exprs = (
        *_alias_set_columns("a"),
        *_alias_set_columns("b"),
        "size AS shared_items",
    )
    self_pairs = representatives.where("copies > 1").selectExpr(*self_pair_exprs)
    return _expand_duplicate_pairs(
        _verify(candidates, item_window.rows, min_jaccard).unionByName(self_pairs),
        duplicate_groups,
    )


def _alias_set_columns(side: str) -> list[str]:
    return [f"{column} AS {column}_{side}" for column in _SET_COLUMNS]


def _ceil_multiply(value: str, factor: Fraction) -> Column:
    numerator, denominator = factor.as_integer_ratio()
    return expr(f"(({value}) * {numerator} + {denominator - 1}) div {denominator}")


def _group_duplicate_sets(set_items: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets by a 128-bit hash of their items.

    Returns each set's ``size``, its group's size (``copies``) and its representative (``leader``).
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "item")).alias(f"hash_{seed}") for seed in (1, 2)
    )
    sets = set_items.groupBy("member").agg(count("*").alias("size"), *hashes)
    return with_group_aggregates(
        sets.where(col("size") >= min_size),
        ["size", "hash_1", "hash_2"],
        F.min("member").alias("leader"),
        count("*").alias("copies"),
    ).select(*_SET_COLUMNS, "leader")


def _rank_shared_items(items: DataFrame) -> RangePartitionedWindow:
    """Keep the items that occur in several sets, ordered by descending frequency within a set."""
    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    shared_items = lookup(items, frequencies.where("frequency > 1"), "item")
    return RangePartitionedWindow.of(
        shared_items, ["member"], [desc("frequency"), "item"]
    )


def _build_signatures(
    ranked_items: DataFrame, least: Fraction, min_size: int
) -> DataFrame:
    """Build each set's signatures, flagged ``as_smaller`` or ``as_larger`` by its role in a pair.

    ``least`` is the Jaccard threshold. A pair uses the ``2 ** level`` classes of the larger set.
    The smaller set must share a greater fraction of its items, so its prefix is shorter.
    """

    def class_level(size: Column) -> Column:
        target_classes = size * float(min(least, 1 - least) / _ITEMS_PER_CLASS)
        return floor(log2(greatest(target_classes, lit(1.0))))

    def in_prefix(min_overlap: Column) -> Column:
        return col("commoner") + num_classes + 1 >= min_overlap

    num_classes = F.pow(2, "level").cast("bigint")
    base_level = class_level(col("size"))
    overlap_ratio = least / (1 + least)
    overlap_lower_bound = greatest(
        _ceil_multiply("size", least),
        _ceil_multiply(f"size + {min_size}", overlap_ratio),
    )
    entry = struct(
        xxhash64("item").alias("item"),
        in_prefix(_ceil_multiply("2 * size", overlap_ratio)).alias("as_smaller"),
        (in_prefix(overlap_lower_bound) & (col("level") == base_level)).alias(
            "as_larger"
        ),
    )
    levels = sequence(base_level, class_level(_ceil_multiply("size", 1 / least)))
    return (
        ranked_items.withColumn("level", explode(levels))
        .withColumn("entry", entry)
        .where("entry.as_smaller OR entry.as_larger")
        .groupBy(*_SET_COLUMNS, "level", pmod("entry.item", num_classes).alias("class"))
        .agg(collect_list("entry").alias("entries"))
        .withColumn("one", explode("entries"))
        .withColumn("other", explode("entries"))
        .where("one.item < other.item")
        .selectExpr(
            *_SET_COLUMNS,
            "xxhash64(level, one.item, other.item) AS signature",
            "one.as_smaller AND other.as_smaller AS as_smaller",
            "one.as_larger AND other.as_larger AS as_larger",
        )
    )


def _find_candidate_pairs(signatures: DataFrame, least: Fraction) -> DataFrame:
    """Find pairs that share a signature and pass the size filter, with the smaller set on side a."""
    signature_counts = signatures.groupBy("signature").agg(
        count_if("as_smaller").alias("rows_a"),
        count_if("as_larger").alias("rows_b"),
        count("*").alias("sets"),
    )
    joinable_counts = signature_counts.where("rows_a > 0 AND rows_b > 0 AND sets > 1")
    shared_signatures = lookup(signatures, joinable_counts, "signature")
    smaller, larger = (
        shared_signatures.where(role).selectExpr(
            "signature", "rows_a", "rows_b", *_alias_set_columns(side)
        )
        for side, role in (("a", "as_smaller"), ("b", "as_larger"))
    )
    return (
        salted_block_join(smaller, larger, ["signature"])
        .where("size_a < size_b OR (size_a = size_b AND member_a < member_b)")
        .where(col("size_a") >= _ceil_multiply("size_b", least))
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _verify(candidates: DataFrame, items: DataFrame, least: Fraction) -> DataFrame:
    """Count each candidate pair's shared items, and keep the pairs that meet the threshold.

    Both sets are hashed into the ``2 ** level`` chunks of the larger one. A pair then joins to one
    row per chunk and side, so the pairs of a set with many candidates can be split across tasks.
    """

    def chunk_level(size: Column) -> Column:
        return ceil(log2(greatest(size / _ITEMS_PER_CHUNK, lit(1.0))))

    num_chunks = F.pow(2, "level").cast("bigint")
    levels = sequence(
        chunk_level(col("size")), chunk_level(_ceil_multiply("size", 1 / least))
    )
    chunks = (
        items.withColumn("level", explode(levels))
        .groupBy("member", "level", pmod(xxhash64("item"), num_chunks))
        .agg(collect_list("item"))
    )
    pair_chunks = candidates.withColumn("level", chunk_level(col("size_b"))).withColumn(
        "chunk", explode(sequence(lit(0), num_chunks - 1))
    )
    for side in "ab":
        chunk_key = [f"member_{side}", "level", "chunk"]
        pair_chunks = lookup(
            pair_chunks, chunks.toDF(*chunk_key, f"items_{side}"), chunk_key
        )
    return (
        pair_chunks.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum(F.size(array_intersect("items_a", "items_b"))).alias("shared_items"))
        .where(
            col("shared_items")
            >= _ceil_multiply("size_a + size_b - shared_items", least)
        )
    )


def _expand_duplicate_pairs(pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Expand each pair of representatives into all pairs of their duplicates, tile by tile."""
    blocks = copies.groupBy("leader", hash_block_id("member", "copies")).agg(
        collect_list("member")
    )
    tile_key = ["member_a", "member_b"]
    for side in "ab":
        tile_key.append(f"block_{side}")
        pairs = spread(
            pairs.withColumn(tile_key[-1], explode_block_ids(f"copies_{side}")),
            tile_key,
        )
    for side in "ab":
        block_key = [f"member_{side}", f"block_{side}"]
        pairs = lookup(pairs, blocks.toDF(*block_key, f"all_{side}"), block_key)
    return (
        pairs.withColumn("copy_a", explode("all_a"))
        .withColumn("copy_b", explode("all_b"))
        .where("member_a != member_b OR copy_a < copy_b")
        .selectExpr(
            "least(copy_a, copy_b) AS member_a",
            "greatest(copy_a, copy_b) AS member_b",
            "shared_items",
            "shared_items / (size_a + size_b - shared_items) AS jaccard",
        )
    )
