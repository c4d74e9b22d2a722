"""Column expressions for lineages, cluster members, quality tiers and gene functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    lit,
    nvl,
    split,
    split_part,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from viromart.schema import HIGH_CONFIDENCE_TIERS

# Taxonomic ranks, in the order they follow the leading "Viruses" in a lineage string.
RANKS = ("realm", "kingdom", "phylum", "class", "order", "family")
UNCLASSIFIED = "Unclassified"

# Placeholder annotations meaning "no known function", and the flag value for hallmark genes.
UNKNOWN_FUNCTIONS = ("Unknown", "NA", "")
HALLMARK_FLAG = "Virus_hallmark"


def taxon(rank: str) -> Column:
    """Extract a vOTU's taxon at ``rank``, or null if its lineage has none."""
    name = split_part("predicted_taxonomy", lit(";"), lit(RANKS.index(rank) + 2))
    return when(name != "", name)


def taxon_or_unclassified(rank: str) -> Column:
    return coalesce(taxon(rank), lit(UNCLASSIFIED))


def taxa_by_rank() -> Column:
    """Parse a lineage into a (``taxon_rank``, ``taxon``) struct per rank, default 'Unclassified'."""
    names = F.slice(split(nvl("predicted_taxonomy", lit("")), ";"), 2, len(RANKS))

    def to_taxon_struct(rank: Column, name: Column) -> Column:
        taxon_name = when(name != "", name).otherwise(UNCLASSIFIED)
        return struct(rank.alias("taxon_rank"), taxon_name.alias("taxon"))

    return zip_with(lit(list(RANKS)), names, to_taxon_struct)


def cluster_members() -> Column:
    """Return a vOTU's distinct sequence IDs: its own contig plus its listed cluster members."""
    members = transform(split(nvl("cluster_members", lit("")), ","), lambda x: trim(x))
    return array_union(array("contig_id"), array_remove(members, ""))


def is_high_confidence() -> Column:
    return col("checkv_quality").isin(*HIGH_CONFIDENCE_TIERS)


def is_hallmark() -> Column:
    """Check whether a gene is a virus hallmark. Evaluates to null if the flag is null."""
    return col("virus_hallmark") == HALLMARK_FLAG


def has_known_function() -> Column:
    return ~col("genomad_annotation").isin(*UNKNOWN_FUNCTIONS)
