"""Row hashing for comparing wide rows without shuffling all their columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns, to distinguish the few row versions that share a key.

    Spark's hash skips nulls, so each column's null indicator is hashed as well.
    """
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})")
