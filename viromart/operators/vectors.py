"""Apply NumPy functions to a ``vector`` column of short vectors, one Arrow batch at a time.

Vectors are dense arrays or, when ``width`` is given, sparse maps from index to value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Receives a batch as a matrix with one vector per row.
BatchFunction = Callable[[np.ndarray], np.ndarray]

_MAX_CELLS_PER_CHUNK = 1 << 22


def to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def iter_numpy_matrices(
    vectors: pa.Array, width: int | None = None
) -> Iterator[np.ndarray]:
    """Yield dense vectors as one matrix, or sparse vectors as dense chunks of ``width`` columns."""
    if width is None:
        yield to_numpy_matrix(vectors)
        return
    offsets = vectors.offsets.to_numpy()
    col_indices = vectors.keys.to_numpy()
    values = vectors.items.to_numpy()
    chunk_size = max(_MAX_CELLS_PER_CHUNK // width, 1)
    for start in range(0, len(vectors), chunk_size):
        bounds = offsets[start : start + chunk_size + 1]
        matrix = np.zeros((len(bounds) - 1, width))
        entries = slice(bounds[0], bounds[-1])
        row_indices = np.repeat(np.arange(len(matrix)), np.diff(bounds))
        matrix[row_indices, col_indices[entries]] = values[entries]
        yield matrix


def to_arrow_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(func: BatchFunction, width: int | None = None) -> Column:
    """Transform the ``vector`` column with ``func``, which must return one row per input row."""

    @arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        return to_arrow_vectors(
            np.vstack([func(chunk) for chunk in iter_numpy_matrices(vectors, width)])
        )

    return apply("vector")


def multiply_vectors(matrix: np.ndarray) -> Column:
    return map_vectors(lambda chunk: chunk @ matrix)


def sum_over_batches(
    df: DataFrame, func: BatchFunction, shape: tuple[int, int], width: int | None = None
) -> np.ndarray:
    """Apply ``func`` to each batch and sum the results, which are small matrices of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            chunk
            for batch in batches
            for chunk in iter_numpy_matrices(batch["vector"], width)
        )
        total = sum(map(func, matrices), np.zeros(shape))
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partial_sums = df.select("vector").mapInArrow(
        sum_partition, "entry bigint, value double"
    )
    result = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("entry").sum("value").collect():
        result.flat[flat_index] = value
    return result


def gram_matrix(df: DataFrame, dimension: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X``, where the rows of ``X`` are the vectors."""
    return sum_over_batches(df, lambda chunk: chunk.T @ chunk, (dimension, dimension))
