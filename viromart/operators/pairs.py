"""Pairwise joins of rows that share a key, salted into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from viromart.operators.joins import lookup, spread

ROWS_PER_BLOCK = 256


def hash_block_id(member_col: str, size: str) -> Column:
    """Return a member's block id when its group of ``size`` rows is hash-partitioned."""
    return pmod(xxhash64(member_col), _block_count(size))


def explode_block_ids(size: str) -> Column:
    """Generate one row per block id for a group of ``size`` rows."""
    return explode(sequence(lit(0), _block_count(size) - 1))


def salted_block_join(
    df_a: DataFrame, df_b: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many join, salting skewed keys to distribute them over many tasks.

    The inputs identify their rows by ``member_a`` and ``member_b``. Both have ``rows_a`` and
    ``rows_b``, upper bounds on each side's row count for the key. Each side is hashed into blocks,
    and every pair of blocks (a tile) is joined independently.
    """
    tile_key = [*key, "block_a", "block_b"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.withColumn(
            f"block_{side}", hash_block_id(f"member_{side}", f"rows_{side}")
        )
        replicated = salted.withColumn(
            f"block_{other_side}", explode_block_ids(f"rows_{other_side}")
        )
        return spread(replicated.drop("rows_a", "rows_b"), tile_key)

    return add_salt(df_a, "a", "b").join(
        add_salt(df_b, "b", "a").hint("merge"), tile_key
    )


def pairwise_overlap(cells: DataFrame) -> DataFrame:
    """Compute the overlap of every pair of members within each ``matrix``.

    ``cells`` has ``matrix``, ``member``, ``item`` and ``amount``. Returns ``member_a < member_b``
    with the number of common items, ``shared_items``, and the sum of the per-item minimum amounts,
    ``shared_amount``. The result is dense, so use this only for reports that need a full matrix.
    Only shared items are compared, and a member's items are never collected into a single row.
    """
    members = cells.select("matrix", "member").distinct()
    # Give every member a zero-amount dummy item so that pairs with no shared items are included.
    padded = cells.withColumn("real", lit(True)).unionByName(
        members.withColumns({"item": lit(0), "amount": lit(0), "real": lit(False)})
    )
    key = ["matrix", "item", "real"]
    member_counts = (
        padded.groupBy(*key).agg(count("*").alias("holders")).where("holders > 1")
    )
    salted = lookup(padded, member_counts, key).withColumn(
        "block", hash_block_id("member", "holders")
    )

    def build_join_side(side: str, other_side: str, other_blocks: Column) -> DataFrame:
        renames = {name: f"{name}_{side}" for name in ("member", "amount", "block")}
        replicated = salted.withColumn(f"block_{other_side}", explode(other_blocks))
        return spread(replicated.drop("holders").withColumnsRenamed(renames), tile_key)

    # Join each pair of blocks only once, in the tile with the lower block id on side a.
    tile_key = [*key, "block_a", "block_b"]
    df_a = build_join_side("a", "b", sequence("block", _block_count("holders") - 1))
    df_b = build_join_side("b", "a", sequence(lit(0), "block"))
    member_cols = ("member_a", "member_b")
    return (
        df_a.join(df_b.hint("merge"), tile_key)
        .where("block_a < block_b OR member_a < member_b")
        .groupBy(
            least(*member_cols).alias("member_a"),
            greatest(*member_cols).alias("member_b"),
        )
        .agg(
            count_if("real").alias("shared_items"),
            F.sum(least("amount_a", "amount_b")).alias("shared_amount"),
        )
    )


def join_pair_members(pairs: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Join the ``members`` attributes of ``member_a`` and ``member_b`` as structs ``a`` and ``b``.

    The structs are swapped where needed, so that ``a`` sorts first by the first non-key column.
    """
    attributes = struct(*(name for name in members.columns if name != key))
    for side in "ab":
        lookup_df = members.select(
            col(key).alias(f"member_{side}"), attributes.alias(side)
        )
        pairs = lookup(pairs, lookup_df, f"member_{side}")
    return pairs.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _block_count(size: str) -> Column:
    return ceil(col(size) / ROWS_PER_BLOCK)
