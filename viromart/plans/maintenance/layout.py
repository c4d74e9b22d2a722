"""Jobs that create a warehouse and optimize its file layout for report queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from viromart.functions.abundance import MIN_COVERAGE, is_covered
from viromart.operators.constraints import enforce, warehouse_breaches
from viromart.operators.joins import union_all
from viromart.schema import FACTS, GENES, QUALITY, TABLES, TAXONOMY, Table
from viromart.session import run_concurrently, new_output_path
from viromart.sources.snapshots import TableLayout
from viromart.sources.warehouse import (
    COVERAGE_FOLDER,
    TIER_FOLDER,
    Warehouse,
    create_warehouse,
    open_for_update,
    open_warehouse,
)

_Z_ORDER_STEPS = 1 << 20


def warehouse_create(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create a warehouse at ``output`` from the tables in ``folder``, and profile its columns.

    Row ids are preserved. If any row violates a declared constraint, a ``ConstraintError`` lists
    the violations and the new warehouse stays empty.
    """
    source = open_warehouse(spark, folder).snapshot
    draft = create_warehouse(
        spark, output or new_output_path(spark, "warehouse")
    ).draft()
    run_concurrently(
        spark,
        lambda: enforce(warehouse_breaches(source.read)),
        *(
            partial(draft.append, table.name, source.read(table.name))
            for table in TABLES
        ),
    )
    warehouse = open_warehouse(spark, draft.publish().location)
    warehouse.register_views()
    return union_all(
        _profile_columns(warehouse.snapshot.read(table.name), table) for table in TABLES
    )


def write_clustered(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Cluster the warehouse, and count contigs, genes and facts per quality tier in the result."""
    return _count_by_tier(
        cluster_tables(open_for_update(spark, location, output), output)
    )


def cluster_tables(warehouse: Warehouse, output: str | None = None) -> Warehouse:
    """Cluster and compact the large tables to enable partition pruning and data skipping.

    Quality rows are partitioned by tier, and facts by whether they meet the coverage threshold.
    Each file covers a narrow range of the lookup keys, so filters can skip files using Parquet
    statistics. Subsequent loads, deletes and repairs write in the same layout.
    """
    well_covered = f"nvl(covered_fraction >= {MIN_COVERAGE}, false)"
    # Each sort order ends in a unique key, so a skewed sample or contig can span multiple files.
    layouts = {
        QUALITY.name: TableLayout({TIER_FOLDER: "checkv_quality"}, ["contig_id"]),
        FACTS.name: TableLayout(
            {COVERAGE_FOLDER: well_covered},
            [_z_order_sql(warehouse.facts, *FACTS.key), *FACTS.key],
        ),
        GENES.name: TableLayout(order=["contig_id", "gene_id"]),
        TAXONOMY.name: TableLayout(order=["predicted_taxonomy", "votu_id"]),
    }
    draft = warehouse.draft(output)
    write_tasks = [
        partial(draft.replace, name, draft.read(name), layouts[name])
        for name in layouts
    ]
    run_concurrently(draft.spark, *write_tasks)
    return open_warehouse(draft.spark, draft.publish().location)


def _z_order_sql(df: DataFrame, first_col: str, second_col: str) -> str:
    """Build Z-order SQL that interleaves the bits of two id columns to cluster rows by both."""
    bounds = df.agg(
        *(struct(F.min(name), F.max(name)) for name in (first_col, second_col))
    ).first()
    spread_bits = []
    for name, (min_id, max_id) in zip((first_col, second_col), bounds):
        bucket = f"width_bucket({name}, {min_id or 0}, {(max_id or 0) + 1}, {_Z_ORDER_STEPS - 2})"
        # Parsing the binary digits as base 4 inserts a zero between bits, ready for interleaving.
        spread_bits.append(f"bigint(conv(bin({bucket}), 4, 10))")
    return f"2 * {spread_bits[0]} + {spread_bits[1]}"


def _profile_columns(df: DataFrame, table: Table) -> DataFrame:
    profile_exprs = ", ".join(
        f"struct('{name}' AS column_name, {position} AS column_position,"
        f" count(*) AS row_count, count(*) - count({name}) AS null_count)"
        for position, name in enumerate(table.columns, start=1)
    )
    profiles = df.selectExpr(f"array({profile_exprs}) AS profiles")
    return profiles.select(lit(table.name).alias("table_name"), inline("profiles"))


def _count_by_tier(warehouse: Warehouse) -> DataFrame:
    gene_counts = warehouse.genes.groupBy("contig_id").agg(
        count("*").alias("gene_rows")
    )
    fact_stats = warehouse.facts.groupBy("quality_id").agg(
        count("*").alias("fact_rows"),
        count_if(is_covered()).alias("covered_facts"),
        F.max(when(is_covered(), col("rpkm"))).alias("max_covered_rpkm"),
    )
    count_cols = ["gene_rows", "fact_rows", "covered_facts"]
    return (
        warehouse.quality.join(warehouse.taxonomy, "contig_id", "left")
        .join(gene_counts, "contig_id", "left")
        .join(fact_stats, "quality_id", "left")
        .groupBy("checkv_quality")
        .agg(
            count("*").alias("contigs"),
            count("votu_id").alias("votus"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            F.max("max_covered_rpkm").alias("max_covered_rpkm"),
        )
    )
