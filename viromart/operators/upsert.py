"""Set-based equivalents of row-by-row inserts and updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from viromart.schema import Table


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using an aggregate to deduplicate map-side."""
    value_cols = [column for column in rows.columns if column not in (*key, *order)]
    last_row = F.max(struct(*order, *value_cols)).alias("_last")
    return rows.groupBy(*key).agg(last_row).select(*key, "_last.*")


def deduplicate_changes(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    updatable_cols: Sequence[str],
) -> DataFrame:
    """Reduce ``rows`` to one row per key, equivalent to upserting them in ``order``.

    ``updatable_cols`` come from the key's last row. All other columns come from its first row,
    including the ``order`` columns, which therefore record when the key first appeared.
    """
    insert_only_cols = [
        column
        for column in rows.columns
        if column not in (*key, *order, *updatable_cols)
    ]
    return (
        rows.groupBy(*key)
        .agg(
            F.min(struct(*order, *insert_only_cols)).alias("_first"),
            F.max(struct(*order, *updatable_cols)).alias("_last"),
        )
        .select(*key, "_first.*", *(f"_last.{column}" for column in updatable_cols))
    )


def overwrite_columns(
    target: DataFrame, changes: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` in ``target`` with the matching change's values, including nulls."""
    updates = changes.select(*key, struct(*columns).alias("_update"))
    return target.join(updates, list(key), "left").selectExpr(
        *(
            (
                f"IF(_update IS NULL, {name}, _update.{name}) AS {name}"
                if name in columns
                else name
            )
            for name in target.columns
        )
    )


def max_id_subquery(target: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the highest existing id, or 0, as the offset for new ids."""
    return target.agg(zeroifnull(F.max(id_col))).scalar()


def filter_effective_changes(
    target: DataFrame, changes: DataFrame, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Keep the changes (one per key) for which :func:`upsert` would insert or modify a row.

    A change appears once for each target row it modifies, with that row's ``passthrough_cols``.
    These columns are null for inserts.
    """
    values = struct(*table.updatable)
    existing = target.select(*table.key, *passthrough_cols, values.alias("_known"))
    joined = with_defaults(changes, table).join(existing, list(table.key), "left")
    return joined.where(~values.eqNullSafe(col("_known"))).select(
        *table.columns, *passthrough_cols
    )


def upsert(target: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Apply one change per key: overwrite a matched row's updatable columns, or insert a row."""
    value_cols = [name for name in table.columns if name not in table.key]
    source = with_defaults(changes, table).select(
        *table.key, struct(*value_cols).alias("_new")
    )
    joined = target.withColumn("_stored", lit(True)).join(
        source, list(table.key), "full"
    )

    def build_merge_expr(name: str) -> str:
        use_source = (
            "_new IS NOT NULL" if name in table.updatable else "_stored IS NULL"
        )
        return (
            name
            if name in table.key
            else f"IF({use_source}, _new.{name}, {name}) AS {name}"
        )

    return joined.selectExpr(*map(build_merge_expr, table.columns))


def with_defaults(rows: DataFrame, table: Table) -> DataFrame:
    """Cast ``rows`` to the table schema. Missing columns get their default; nulls stay null."""
    input_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({field.name if field.name in input_cols else field.default} AS {field.type})"
            f" AS {field.name}"
            for field in table.fields
        )
    )
