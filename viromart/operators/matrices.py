"""Distributed factorisation of a sparse matrix whose dimensions both grow with the data.

The matrix is a DataFrame of ``row``, ``column`` and ``value``, and a factor is a DataFrame with one
short ``vector`` per row or per column. Products are joins followed by sums, so a dense row or
column is just a skewed join key. Only square matrices of the vector dimension are collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    transform,
)

from viromart.operators.joins import lookup
from viromart.operators.ordering import sum_before, with_running
from viromart.operators.vectors import (
    to_numpy_matrix,
    to_arrow_vectors,
    gram_matrix,
    map_vectors,
    multiply_vectors,
)
from viromart.session import materialize, materialize_result, release

# Basis vectors added per eigensolver iteration, and the maximum number retained on restart.
_KRYLOV_BLOCK_SIZE = 16
_RESTART_BASIS_SIZE = 32

# Variances below this relative threshold are treated as rounding noise.
_NOISE_THRESHOLD = 1e-11

_COORDINATE_DESCENT_SWEEPS = 30

# Each task processes one column block (panel), which has fewer than twice this many cells.
PANEL_CELLS = 3_000_000
_MIN_PANELS = 12


def compute_pca_scores(
    cells: DataFrame,
    components: int,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute each row's ``scores`` on the top principal components of the column-centred matrix.

    Uses a restarted block Krylov method. It stops once each component's residual bounds its
    relative error by ``tolerance``, ignoring mixing with components of almost equal variance.
    """
    cells = materialize(cells)
    random_init = cells.withColumn(
        "vector", _random_vector("column", _KRYLOV_BLOCK_SIZE, -0.5)
    )
    subspace = _with_intercept(
        _sum_vectors_by_key("row", random_init, _KRYLOV_BLOCK_SIZE), "vector"
    )
    gram = gram_matrix(subspace, 1 + _KRYLOV_BLOCK_SIZE)
    noise = _NOISE_THRESHOLD * np.trace(gram[1:, 1:])
    new_basis = _centering_matrix(gram)[:, 1:]
    restart_basis = gram[:, :0]
    restart_images = gram[:, :0]

    # Each tall matrix below is represented by its coefficients on the columns of the subspace.
    for _ in range(max_iterations):
        num_retained = restart_basis.shape[1]
        num_new = new_basis.shape[1]
        subspace = _extend_subspace(
            cells,
            subspace,
            np.hstack([restart_basis, new_basis, restart_images]),
            num_retained,
            num_new,
        )
        gram = gram_matrix(subspace, 1 + 2 * (num_retained + num_new))
        variances, ritz_vectors, images = _rayleigh_ritz(gram, noise)

        residuals = images - ritz_vectors * variances
        residual_norms = np.sqrt(
            np.abs(np.einsum("ij,ij->j", residuals, gram @ residuals))
        )
        unconverged = np.flatnonzero(
            residual_norms**2 > _NOISE_THRESHOLD * variances.max(initial=0) ** 2
        )
        max_residuals = tolerance * _eigenvalue_gaps(variances)
        if all(
            residual_norms[i] <= max_residuals[i] for i in unconverged if i < components
        ):
            scores = np.zeros((len(gram), components))
            scores[:, : len(variances)] = (images / np.sqrt(variances))[:, :components]
            return subspace.select("row", multiply_vectors(scores).alias("scores"))

        new_basis = (residuals[:, unconverged] / residual_norms[unconverged])[
            :, :_KRYLOV_BLOCK_SIZE
        ]
        restart_basis = ritz_vectors[:, :_RESTART_BASIS_SIZE]
        restart_images = images[:, :_RESTART_BASIS_SIZE]
    raise RuntimeError(
        f"The principal components did not converge in {max_iterations} passes."
    )


def compute_nmf_factors(
    cells: DataFrame,
    rank: int,
    tolerance: float = 0.002,
    panel_cells: int = PANEL_CELLS,
) -> tuple[DataFrame, DataFrame]:
    """Compute non-negative row and column factors that approximate the matrix, zeros included.

    Runs alternating least squares until the relative improvement in the explained sum of squares
    falls below ``tolerance``. Each component of the column factor has unit norm, and components
    are sorted by descending magnitude.

    The cells are partitioned once into blocks of whole columns and cached. An iteration shuffles
    only one vector in each direction for every row of a block.
    """
    matrix = _BlockedMatrix.of(cells, panel_cells)
    # Initialise the rows with skewed random weights so that the components separate quickly.
    initial_vector = transform(
        _random_vector("row", rank, 0.0), lambda weight: weight**8
    )
    blocks_by_row = matrix.cells.groupBy("row").agg(
        collect_set("panel").alias("panels")
    )
    row_factor = materialized = materialize(
        blocks_by_row.withColumn("vector", initial_vector)
    )
    row_gram = gram_matrix(row_factor, rank)
    explained_ss = 0.0
    while True:
        sums, column_gram = matrix.sweep(row_factor, row_gram)
        solution = map_vectors(partial(_solve_nnls, column_gram))
        fitted = sums.where("gram_row IS NULL").select(
            "row", "panels", solution.alias("vector")
        )
        fitted_gram = gram_matrix(fitted, rank)
        previous_ss = explained_ss
        explained_ss = float((fitted_gram * column_gram).sum())
        if not explained_ss - previous_ss > tolerance * explained_ss:
            break
        release(materialized)
        row_factor = fitted
        row_gram = fitted_gram
        materialized = sums
    column_factor = matrix.columns(row_factor, row_gram)
    row_factor = fitted.drop("panels")
    row_gram = fitted_gram
    release(materialized)
    matrix.release()

    norms = np.sqrt(np.diag(column_gram))
    order = np.argsort(-np.diag(row_gram) * norms**2, kind="stable")
    scale = np.diag(np.where(norms > 0, norms, 1.0))
    return (
        row_factor.withColumn("vector", multiply_vectors(scale[:, order])),
        column_factor.withColumn(
            "vector", multiply_vectors(np.linalg.inv(scale)[:, order])
        ),
    )


@dataclass(frozen=True)
class _BlockedMatrix:
    """A matrix partitioned into column blocks, with the block id in ``panel`` of ``cells``.

    ``held`` has the cells of all blocks, partitioned by block and cached. A column that is too long
    for a block, or contains nulls, is unassigned: its cells go in ``loose`` and are multiplied
    using joins.
    """

    cells: DataFrame
    held: DataFrame
    loose: DataFrame | None
    tasks: int

    @classmethod
    def of(cls, cells: DataFrame, panel_cells: int) -> _BlockedMatrix:
        cells = materialize(cells)
        num_cells = cells.count()
        num_partitions = max(-(-num_cells // panel_cells), _MIN_PANELS)
        assign_blocks = partial(
            _assign_column_blocks, cells, num_cells // num_partitions + 1, panel_cells
        )
        with_block_ids = materialize_result(cells.sparkSession, assign_blocks)
        release(cells)
        assigned = with_block_ids.where("panel IS NOT NULL").repartitionById(
            num_partitions, "panel"
        )
        unassigned = with_block_ids.where("panel IS NULL")
        cached = assigned.sortWithinPartitions("panel").persist()
        return cls(
            with_block_ids,
            cached,
            unassigned if cached.count() < num_cells else None,
            num_partitions,
        )

    def columns(self, row_factor: DataFrame, gram: np.ndarray) -> DataFrame:
        """Solve for the column factor, given the row factor and its Gram matrix."""
        schema = f"{self.cells.select('column').schema.toDDL()}, vector array<double>"
        column_factor = materialize(
            self._apply(row_factor, gram, _block_column_factors, schema)
        )
        if self.loose is None:
            return column_factor
        return column_factor.unionByName(
            _solve_factor(self.loose, row_factor, "row", gram)
        )

    def sweep(
        self, row_factor: DataFrame, gram: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the matrix times the solved column factor, and that factor's Gram matrix.

        Both are sums over the blocks, so the DataFrame also has Gram rows, indexed by ``gram_row``.
        """
        rank = len(gram)
        key_ddl = self.cells.select("row").schema.toDDL()
        schema = f"{key_ddl}, panel int, gram_row int, vector array<double>"
        partial_sums = self._apply(row_factor, gram, _block_partial_sums, schema)
        column_gram = np.zeros_like(gram)
        unassigned_factors = (
            []
            if self.loose is None
            else [_solve_factor(self.loose, row_factor, "row", gram)]
        )
        for column_factor in unassigned_factors:
            column_gram += gram_matrix(column_factor, rank)
            products = _multiply_by_factor(self.loose, column_factor, "column", rank)
            partial_sums = partial_sums.unionByName(products, allowMissingColumns=True)
        vector_sum = array(*(F.sum(col("vector")[i]) for i in range(rank))).alias(
            "vector"
        )
        block_ids = collect_list("panel").alias("panels")
        # Each block emits a row only once, so map-side aggregation would not reduce the shuffle.
        sums = materialize(
            partial_sums.repartition("row")
            .groupBy("row", "gram_row")
            .agg(vector_sum, block_ids)
        )
        release(*unassigned_factors)
        for record in sums.where("gram_row IS NOT NULL").collect():
            column_gram[record.gram_row] += record.vector
        return sums, column_gram

    def release(self) -> None:
        self.held.unpersist()
        release(self.cells)

    def _apply(
        self, row_factor: DataFrame, gram: np.ndarray, step: Callable, schema: str
    ) -> DataFrame:
        """Apply ``step`` to each block's cells, cogrouped with the vectors of the block's rows."""
        replicated = row_factor.select(
            explode("panels").alias("panel"), "row", "vector"
        )
        vectors = replicated.repartitionById(self.tasks, "panel").groupBy("panel")
        cogrouped = self.held.groupBy("panel").cogroup(vectors)
        return cogrouped.applyInArrow(
            lambda cells, factor: step(gram, cells, factor), schema
        )


def _assign_column_blocks(cells: DataFrame, size: int, longest: int) -> DataFrame:
    """Assign columns of at most ``longest`` cells to blocks of about ``size`` cells.

    Columns with the same first row are co-located, so that each row occurs in fewer blocks.
    """
    column_stats = cells.groupBy("column").agg(
        count("*").alias("cells"),
        expr("count(row, column, value) AS complete"),
        F.min("row").alias("first_row"),
    )
    eligible = column_stats.where(
        f"complete = cells AND cells <= {longest}"
    ).withColumn("all", lit(0))
    offsets = with_running(
        eligible, ["all"], ["first_row", "column"], earlier=sum_before("cells")
    )
    block_ids = offsets.selectExpr("column", f"int(earlier div {size}) AS panel")
    return lookup(cells, block_ids, "column", "left")


def _solve_block(
    gram: np.ndarray, cells: pa.Table, factor: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Solve for one block's column vectors, given the row ``factor``.

    Returns the column keys, their vectors, and the product of the block with those vectors.
    """
    row_idx = (
        pc.index_in(cells["row"], factor["row"].combine_chunks())
        .to_numpy()
        .astype(np.intp)
    )
    encoded = cells["column"].combine_chunks().dictionary_encode()
    column_idx = encoded.indices.to_numpy().astype(np.intp)
    values = cells["value"].to_numpy()

    def sparse_matmul(
        vectors: np.ndarray, source_idx: np.ndarray, target_idx: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(target_idx, values * component[source_idx])
                for component in vectors.T
            ]
        )

    products = sparse_matmul(
        to_numpy_matrix(factor["vector"].combine_chunks()), row_idx, column_idx
    )
    solution = _solve_nnls(gram, products)
    return encoded.dictionary, solution, sparse_matmul(solution, column_idx, row_idx)


def _block_column_factors(
    gram: np.ndarray, cells: pa.Table, factor: pa.Table
) -> pa.Table:
    column_keys, solution, _ = _solve_block(gram, cells, factor)
    return pa.table({"column": column_keys, "vector": to_arrow_vectors(solution)})


def _block_partial_sums(
    gram: np.ndarray, cells: pa.Table, factor: pa.Table
) -> pa.Table:
    _, solution, products = _solve_block(gram, cells, factor)
    row_sums = factor.select(["row", "panel"]).append_column(
        "vector", to_arrow_vectors(products)
    )
    gram_sums = {
        "gram_row": np.arange(len(gram), dtype=np.int32),
        "vector": to_arrow_vectors(solution.T @ solution),
    }
    return pa.concat_tables([row_sums, pa.table(gram_sums)], promote_options="default")


def _random_vector(key: str, dim: int, low: float) -> Column:
    """Generate a deterministic vector per ``key`` value, uniform on ``[low, low + 1)``."""
    exprs = (
        f"pmod(xxhash64({i}, {key}), 1000003) / 1000003 + {low}d" for i in range(dim)
    )
    return expr(f"array({', '.join(exprs)})")


def _sum_vectors_by_key(key: str, weighted_vectors: DataFrame, dim: int) -> DataFrame:
    sums = ", ".join(f"sum(value * vector[{i}])" for i in range(dim))
    return weighted_vectors.groupBy(key).agg(expr(f"array({sums})").alias("vector"))


def _multiply_by_factor(
    cells: DataFrame, factor: DataFrame, axis: str, dim: int
) -> DataFrame:
    """Multiply the matrix by a row or column factor, returning a factor for the other axis."""
    other_axis = "column" if axis == "row" else "row"
    return _sum_vectors_by_key(
        other_axis, lookup(cells, factor.select(axis, "vector"), axis), dim
    )


def _with_intercept(df: DataFrame, *array_cols: str) -> DataFrame:
    """Concatenate the arrays into a materialised vector with a leading 1, used for centring."""
    return materialize(
        df.select("row", concat(array(lit(1.0)), *array_cols).alias("vector"))
    )


def _centering_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that subtracts the mean from each vector component."""
    weights = np.eye(len(gram))
    weights[0] -= gram[0] / max(gram[0, 0], 1)
    return weights


def _extend_subspace(
    cells: DataFrame,
    subspace: DataFrame,
    coefficients: np.ndarray,
    num_retained: int,
    num_new: int,
) -> DataFrame:
    """Build the next subspace: the retained and new basis vectors, followed by their images.

    ``coefficients`` yields everything except the images of the new basis vectors, which require one
    multiplication by the transposed matrix and one by the matrix.
    """
    transformed = materialize(
        subspace.select("row", multiply_vectors(coefficients).alias("mixed"))
    )
    new_basis = transformed.withColumn(
        "vector", F.slice("mixed", num_retained + 1, num_new)
    )
    images = _multiply_by_factor(
        cells, _multiply_by_factor(cells, new_basis, "row", num_new), "column", num_new
    )
    extended = _with_intercept(transformed.join(images, "row"), "mixed", "vector")
    release(subspace, transformed)
    return extended


def _rayleigh_ritz(
    gram: np.ndarray, noise: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the variances above ``noise``, descending, with their Ritz vectors and images."""
    directions, images = np.hsplit(_centering_matrix(gram)[:, 1:], 2)
    eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ gram @ directions)
    is_independent = (
        eigenvalues > _NOISE_THRESHOLD * np.diag(gram)[1 : 1 + len(eigenvalues)].max()
    )
    basis = eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])

    projected = basis.T @ directions.T @ gram @ images @ basis
    variances, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    order = np.flatnonzero(variances > noise)[::-1]
    weights = basis @ eigenvectors[:, order]
    return variances[order], directions @ weights, images @ weights


def _eigenvalue_gaps(variances: np.ndarray) -> np.ndarray:
    """Return each variance's gap to its nearest neighbour, floored at 1/40 of the variance."""
    gaps = -np.diff(variances, prepend=np.inf, append=0)
    return np.maximum(np.minimum(gaps[:-1], gaps[1:]), variances / 40)


def _solve_factor(
    cells: DataFrame, factor: DataFrame, axis: str, gram: np.ndarray
) -> DataFrame:
    """Solve for the other axis's non-negative factor, given ``factor`` and its Gram matrix."""
    products = _multiply_by_factor(cells, factor, axis, len(gram))
    return materialize(
        products.withColumn("vector", map_vectors(partial(_solve_nnls, gram)))
    )


def _solve_nnls(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for a batch of rows by coordinate descent."""
    solution = np.maximum(products @ np.linalg.pinv(gram, hermitian=True), 0)
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for k in np.flatnonzero(np.diag(gram) > 0):
            solution[:, k] = np.maximum(
                solution[:, k] + (products[:, k] - solution @ gram[k]) / gram[k, k], 0
            )
    return solution
