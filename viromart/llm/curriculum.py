"""Curriculum data mixing with source weights that vary over the course of training.

Training time is normalized to [0, 1]. Each source has a piecewise-linear weight schedule with
evenly spaced knots. The total area under the schedule determines the source's share of the word
budget, and the area up to a given time is its cumulative demand. Each source's documents are queued
once per epoch, and each is positioned at the time when cumulative demand reaches its midpoint.
Sorting all documents by position interleaves the sources in the scheduled proportions.

Per-source data stays in DataFrames throughout, so the number and size of sources are not limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from viromart.operators.joins import lookup
from viromart.operators.ordering import sum_before, with_running
from viromart.session import materialize, materialize_result


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_curriculum(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which training positions, each document is sampled.

    ``schedules_df`` has a ``source`` and a ``weights`` array; a single weight means a constant
    schedule. Null is a valid source. Missing, null and negative weights are treated as 0. The
    budget is ``budget_share`` of the total word count. Each source's ``target`` is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the other sources by weight.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (words sampled, including repeats), ``source``, ``positions`` (one per use) and ``row_key``.
    Documents are never split, so a source can miss its target by up to half a document. Documents
    with no words are never sampled. Duplicate rows are treated as separate documents. The result
    is deterministic for a given ``seed``.
    """
    doc_sizes_df = documents_df.select(
        "doc_id",
        _source_key(),
        word_count("text").alias("size"),
        _row_key().alias("row_key"),
    )

    def build_plan() -> DataFrame:
        indexed_df = materialize(
            doc_sizes_df.withColumn("row", monotonically_increasing_id())
        )
        targets_df = materialize(
            _compute_source_targets(indexed_df, schedules_df, budget_share, max_epochs)
        )
        queue_order = [xxhash64("row_key", lit(seed)), "doc_id", "row"]
        queued_df = with_running(
            indexed_df, ["origin"], queue_order, ahead=sum_before("size")
        )
        with_targets_df = materialize(lookup(queued_df, targets_df, "origin"))
        use_counts_df = _with_use_counts(
            materialize(_defer_first_overflow(with_targets_df))
        )
        return use_counts_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("uses") * col("size")).alias("taken"),
            "origin.source",
            _training_positions().alias("positions"),
            "row_key",
        )

    return materialize_result(documents_df.sparkSession, build_plan)


def apply_curriculum(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Repeat each document once per position in ``plan_df`` and sort by position."""
    join_key = struct("doc_id", col("row_key").alias("row_key")).alias("key")
    positions_df = plan_df.select(join_key, explode("positions").alias("position"))
    keyed_df = documents_df.select(
        struct("doc_id", _row_key().alias("row_key")).alias("key"),
        struct("*").alias("row"),
    )
    scheduled_df = keyed_df.dropDuplicates(["key"]).join(positions_df, "key")
    return scheduled_df.orderBy("position", "key").select("row.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _row_key() -> Column:
    return xxhash64("doc_id", "source", isnull("source"), "text")


def _compute_source_targets(
    doc_sizes_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's size, ``weights``, cumulative ``areas`` at each knot and ``target``."""
    weights_df = schedules_df.groupBy(_source_key()).agg(
        F.max("weights").alias("weights")
    )
    source_sizes_df = doc_sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    knot_weights = expr("""transform(
            IF(size(weights) > 1, weights, array_repeat(get(weights, 0), 2)),
            weight -> greatest(nanvl(CAST(weight AS DOUBLE), 0D), 0D))""")
    cumulative_areas = expr(
        """aggregate(sequence(1, size(weights) - 1), array(0D), (areas, i) -> array_append(
            areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2 / (size(weights) - 1)))"""
    )
    joined_df = source_sizes_df.join(weights_df, "origin", "left")
    sources_df = materialize(
        joined_df.withColumn("weights", knot_weights).withColumn(
            "areas", cumulative_areas
        )
    )

    # Water-filling: each source that hits its cap raises the words per unit weight for the rest.
    words_per_weight, prev_capped_count = 0.0, None
    weight = element_at("areas", -1)
    cap = max_epochs * col("source_size")
    while True:
        is_capped = words_per_weight * weight >= cap
        totals = sources_df.agg(
            count_if(is_capped).alias("limited"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("fixed"),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))).alias("free_weight"),
        ).first()
        if totals.limited == prev_capped_count or not totals.free_weight:
            return sources_df.withColumn(
                "target", least(words_per_weight * weight, cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (budget_share * totals.words - totals.fixed) / float(totals.free_weight),
        )
        prev_capped_count = totals.limited


def _full_epochs() -> Column:
    return floor(coalesce(try_divide("target", "source_size"), lit(0)))


def _remaining_budget() -> Column:
    """Return the word budget left in the source's final partial epoch before this document."""
    return col("target") - _full_epochs() * col("source_size") - col("ahead")


def _find_first_overflow(queued_df: DataFrame) -> DataFrame:
    return queued_df.where(
        (_remaining_budget() >= 0) & (_remaining_budget() < col("size"))
    )


def _defer_first_overflow(queued_df: DataFrame) -> DataFrame:
    """Move each source's first document that exceeds the remaining budget to the end of its queue.

    Long documents are the most likely to overflow, and would leave the most budget unfilled.
    """
    queue_entry = struct("row", "ahead", "size")
    deferred_df = _find_first_overflow(queued_df).select(
        "origin", queue_entry.alias("it")
    )
    new_offset = (
        when(col("row") == col("it.row"), col("source_size") - col("size"))
        .when(col("ahead") > col("it.ahead"), col("ahead") - col("it.size"))
        .otherwise(col("ahead"))
    )
    return (
        queued_df.join(deferred_df, "origin", "left")
        .withColumn("ahead", new_offset)
        .drop("it")
    )


def _with_use_counts(queued_df: DataFrame) -> DataFrame:
    """Add ``uses``: the source's full epoch count, plus one for documents in the partial epoch.

    The partial epoch contains the longest queue prefix that fits the budget, plus the one later
    document that best fills the remaining gap.
    """
    fits_budget = col("size") <= _remaining_budget()
    gap_error = F.abs(col("gap") - col("size"))
    gaps_df = _find_first_overflow(queued_df).select(
        "origin", _remaining_budget().alias("gap")
    )
    best_fit_df = (
        queued_df.where(~fits_budget)
        .join(gaps_df, "origin")
        .where(gap_error < col("gap"))
        .groupBy("origin")
        .agg(min_by("row", struct(gap_error, "ahead")).alias("closer"))
    )
    in_partial_epoch = fits_budget | col("row").eqNullSafe(col("closer"))
    use_count = when(
        col("size") > 0, _full_epochs() + in_partial_epoch.cast("long")
    ).otherwise(0)
    return lookup(queued_df, best_fit_df, "origin", "left").withColumn(
        "uses", use_count
    )


def _training_positions() -> Column:
    """Return, for each use of a document, the time when cumulative demand reaches its midpoint."""

    def position_for_epoch(_: Column, epoch: Column) -> Column:
        midpoint_offset = epoch * col("source_size") + col("ahead") + col("size") / 2
        return _invert_cumulative_weight(
            least(midpoint_offset / col("target"), lit(1.0)) * element_at("areas", -1)
        )

    return transform(array_repeat(lit(0), col("uses").cast("int")), position_for_epoch)


def _invert_cumulative_weight(area: Column) -> Column:
    """Return the earliest time at which the area under the schedule reaches ``area`` (> 0)."""
    weights = col("weights")
    num_segments = size("weights") - 1
    segment = size(F.filter("areas", lambda knot_area: knot_area < area)) - 1
    residual = (area - col("areas")[segment]) * num_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve start_weight * x + slope * x ** 2 / 2 = residual in a form that allows a zero slope.
    sqrt_discriminant = sqrt(greatest(start_weight**2 + 2 * slope * residual, lit(0.0)))
    return (
        segment + least(2 * residual / (start_weight + sqrt_discriminant), lit(1.0))
    ) / num_segments
