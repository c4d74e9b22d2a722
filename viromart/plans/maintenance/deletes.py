"""Jobs that apply the curators' delete requests.

Rows referenced by facts cannot be deleted, and deleting a vOTU cascades to its genes. Only files
that contain deleted rows are rewritten. ``requests`` has ``target_kind`` and ``target_key`` columns
and defaults to the landing table at ``location``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from viromart.operators.joins import lookup, union_all
from viromart.plans.star import with_contig
from viromart.schema import FACTS, GENES, QUALITY, SAMPLES, TAXONOMY, Table
from viromart.session import run_concurrently, materialize
from viromart.sources.landing import read_delete_requests
from viromart.sources.warehouse import Warehouse, open_for_update

# Maps each request kind to its target table, followed by any tables the delete cascades to.
DELETE_TARGETS = {
    "sample": (SAMPLES,),
    "votu": (TAXONOMY, GENES),
    "quality": (QUALITY,),
}


def delete_restrict(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Delete the requested samples, vOTUs and quality rows that no fact references.

    Returns each distinct request with its outcome: 'deleted', 'refused' or 'not_found'.
    """
    warehouse = open_for_update(spark, location, output)
    outcomes = _evaluate_requests(
        warehouse, _resolve_requests(spark, location, requests), list(DELETE_TARGETS)
    )
    _delete_and_publish(
        warehouse, _deletable_keys(outcomes, list(DELETE_TARGETS)), output
    )
    return outcomes


def delete_cascade(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Delete the requested vOTUs that have no facts, cascading to their genes.

    Returns a summary of the deleted and remaining rows for every original vOTU.
    """
    before = open_for_update(spark, location, output)
    outcomes = _evaluate_requests(
        before, _resolve_requests(spark, location, requests), ["votu"]
    )
    after = _delete_and_publish(before, _deletable_keys(outcomes, ["votu"]), output)

    sources = {
        "votu_before": before.taxonomy,
        "votu_after": after.taxonomy,
        "genes_before": before.genes,
        "genes_after": after.genes,
        "quality_after": after.quality,
    }
    tagged = (
        df.select("contig_id", lit(tag).alias("source")) for tag, df in sources.items()
    )
    counts = (
        union_all(tagged)
        .groupBy("contig_id")
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    return counts.where("votu_before > 0").selectExpr(
        "contig_id",
        "votu_after = 0 AS deleted",
        "genes_before - genes_after AS genes_deleted",
        "genes_after AS genes_left",
        "quality_after > 0 AS has_quality_row",
    )


def sample_withdrawal(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Delete the requested samples and all their facts, and report the affected vOTUs."""
    before = open_for_update(spark, location, output)
    sample_names = _requested_keys(
        _resolve_requests(spark, location, requests), "sample"
    )
    withdrawn_ids = materialize(
        before.samples.join(sample_names, "sample_name").select("sample_id")
    )
    after = _delete_and_publish(
        before, {FACTS: withdrawn_ids, SAMPLES: withdrawn_ids}, output
    )

    removed_counts = (
        before.facts.join(withdrawn_ids, "sample_id", "left_semi")
        .groupBy("votu_id")
        .agg(
            count("*").alias("facts_removed"),
            F.sum("raw_read_count").alias("reads_removed"),
        )
    )
    remaining_counts = after.facts.groupBy("votu_id").agg(
        count("*").alias("facts_left")
    )
    return (
        with_contig(removed_counts.join(remaining_counts, "votu_id", "left"), after)
        .select("contig_id", "facts_removed", "reads_removed", "facts_left")
        .fillna(0)
    )


def _resolve_requests(
    spark: SparkSession, location: str, requests: DataFrame | None
) -> DataFrame:
    return read_delete_requests(spark, location) if requests is None else requests


def _target_table(kind: str) -> Table:
    return DELETE_TARGETS[kind][0]


def _key_column(kind: str) -> str:
    return _target_table(kind).key[0]


def _requested_keys(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct keys requested for ``kind``, aliased to the target table's key column."""
    matching_requests = requests.where(
        (col("target_kind") == kind) & isnotnull("target_key")
    )
    return matching_requests.select(
        col("target_key").alias(_key_column(kind))
    ).distinct()


def _evaluate_requests(
    warehouse: Warehouse, requests: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Determine the outcome of each distinct request, scanning the fact table once for all kinds."""
    targets = union_all(
        _requested_keys(requests, kind)
        .join(
            warehouse.snapshot.read(_target_table(kind).name), _key_column(kind), "left"
        )
        .select(lit(kind), _key_column(kind), _target_table(kind).id)
        .toDF("target_kind", "target_key", "row_id")
        for kind in kinds
    )
    join_keys = ["target_kind", "row_id"]
    reference_counts = (
        warehouse.facts.select(
            *(col(_target_table(kind).id).alias(kind) for kind in kinds)
        )
        .unpivot([], list(kinds), *join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("blocking_facts"))
    )
    target_counts = lookup(targets, reference_counts, join_keys, "left").fillna(
        0, ["blocking_facts"]
    )
    outcome = (
        when(isnull("row_id"), "not_found")
        .when(col("blocking_facts") > 0, "refused")
        .otherwise("deleted")
    )
    return materialize(
        target_counts.select(
            "target_kind", "target_key", outcome.alias("outcome"), "blocking_facts"
        )
    )


def _deletable_keys(
    outcomes: DataFrame, kinds: Sequence[str]
) -> dict[Table, DataFrame]:
    """Return the keys to delete from each table."""
    approved = outcomes.where(col("outcome") == "deleted")
    return {
        table: approved.where(col("target_kind") == kind).select(
            col("target_key").alias(_key_column(kind))
        )
        for kind in kinds
        for table in DELETE_TARGETS[kind]
    }


def _delete_and_publish(
    warehouse: Warehouse, keys_by_table: Mapping[Table, DataFrame], output: str | None
) -> Warehouse:
    draft = warehouse.draft(output)
    delete_tasks = (
        partial(draft.delete, table.name, keys) for table, keys in keys_by_table.items()
    )
    run_concurrently(draft.spark, *delete_tasks)
    return Warehouse(draft.publish())
