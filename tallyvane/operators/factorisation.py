"""Low-rank approximation of a tall-and-skinny matrix with missing values.

Uses alternating least squares (ALS) with Huber weights, so outliers do not distort the factors.
The matrix may have any number of rows, but its columns (e.g. calendar days) must be few enough to
send to every task. Each iteration is then a single scan that fits rows locally and returns a few
sums per column, whereas MLlib's ALS would shuffle both sides on every iteration.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch

# The loss is quadratic for residuals up to this magnitude and linear beyond it.
_HUBER_THRESHOLD = 3.0
# Rows are fitted in blocks of about this many cells so that the arrays stay in the CPU cache.
_BLOCK_CELLS = 2**17


class Factorisation(NamedTuple):
    """The observed ``cells`` with their ``fitted`` values, and each column's ``factors``."""

    cells: DataFrame
    columns: DataFrame


def factorise(
    cells: DataFrame,
    rank: int,
    seed: int,
    ridge: float = 5.0,
    tolerance: float = 1e-4,
    max_passes: int = 300,
) -> Factorisation:
    """Approximate each ``value`` as the dot product of its ``row`` loadings and ``column`` factors.

    Converges when an iteration reduces the loss per cell by at most ``tolerance``, and raises if
    that takes more than ``max_passes`` iterations. The loss assumes values of roughly unit scale.
    """
    matrix = scratch.checkpoint(_build_blocks(cells))
    column_means = (
        matrix.select(F.inline("columns"))
        .groupBy("column")
        .agg(F.sum("total") / F.sum("cells"))
    )
    columns, means = map(np.array, column_means.toArrow().sort_by("column").columns)
    # Initialise the first factor with the column means and the others with random noise.
    noise = np.random.default_rng(seed).normal(scale=0.1, size=(len(columns), rank - 1))
    model = _Model(columns, np.column_stack([means, noise]), ridge, tolerance)
    previous_loss = np.inf
    for _ in range(max_passes):
        partial_sums = matrix.mapInArrow(
            model.column_equations, "place bigint, part double"
        )
        sums = (
            partial_sums.groupBy("place")
            .sum("part")
            .toArrow()
            .sort_by("place")
            .column(1)
            .to_numpy()
        )
        num_cells, rows_loss = sums[:2] if len(sums) else (0, 0)
        loss = rows_loss + ridge * np.sum(model.factors**2)
        if previous_loss - loss <= tolerance * num_cells:
            break
        equations = np.reshape(sums[2:], (len(columns), rank, rank + 1))
        model = replace(model, factors=_solve(equations, ridge))
        previous_loss = loss
    else:
        raise RuntimeError(f"the factors did not converge in {max_passes} passes")

    factors = pa.array(list(model.factors), pa.list_(pa.float64()))
    key_schema = cells.select("row", "column").schema
    return Factorisation(
        matrix.mapInArrow(
            model.fitted, f"{key_schema.toDDL()}, value double, fitted double"
        ),
        cells.sparkSession.createDataFrame(
            pa.table({"column": columns, "factors": factors})
        ),
    )


def _build_blocks(cells: DataFrame) -> DataFrame:
    """Group whole rows into blocks, packing cells as bytes to avoid per-iteration conversion."""
    dtypes = dict(cells.dtypes)
    block_schema = f"""
        rows array<struct<row: {dtypes["row"]}, cells: int>>,
        columns array<struct<column: {dtypes["column"]}, cells: bigint, total: double>>,
        places binary, values binary"""
    rows = cells.groupBy("row").agg(
        F.collect_list(F.struct("column", "value")).alias("cells")
    )
    return rows.mapInArrow(_pack_blocks, block_schema)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks. ``places`` is each cell's index into its block's ``columns``."""

    def to_struct_list(**fields) -> pa.ListArray:
        entries = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays([0, len(entries)], entries)

    for batch in batches:
        row_sizes = batch["cells"].value_lengths().to_numpy()
        _, block_starts = np.unique(
            np.cumsum(row_sizes) // _BLOCK_CELLS, return_index=True
        )
        for start, end in pairwise([*block_starts, len(batch)]):
            rows = batch[start:end]
            column, value = (
                field.to_numpy() for field in rows["cells"].flatten().flatten()
            )
            column_ids, local_idx, counts = np.unique(
                column, return_inverse=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "rows": to_struct_list(row=rows["row"], cells=row_sizes[start:end]),
                    "columns": to_struct_list(
                        column=column_ids,
                        cells=counts,
                        total=np.bincount(local_idx, value),
                    ),
                    "places": [local_idx.astype(np.int32).tobytes()],
                    "values": [value.astype(np.float64).tobytes()],
                }
            )


@dataclass(frozen=True)
class _Model:
    """Sorted column ids with one row of ``factors`` per column. Methods run on executors."""

    columns: np.ndarray
    factors: np.ndarray
    ridge: float
    tolerance: float

    def column_equations(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's cell count, loss and partial normal equations for each column."""
        num_columns, rank = self.factors.shape
        totals = np.zeros(2)
        equations = np.zeros((num_columns, rank, rank + 1))
        for _, row_sizes, column, value in self._blocks(batches):
            loadings, weight, loss = self._fit_rows(row_sizes, column, value)
            sum_by_column = partial(np.bincount, column, minlength=num_columns)
            equations += _normal_equations(sum_by_column, loadings, value, weight)
            totals += len(value), loss
        partial_sums = np.concatenate([totals, equations.ravel()])
        yield pa.record_batch(
            {"place": np.arange(len(partial_sums)), "part": partial_sums}
        )

    def fitted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every observed cell with its fitted value."""
        for row_ids, row_sizes, column, value in self._blocks(batches):
            loadings, _, _ = self._fit_rows(row_sizes, column, value)
            yield pa.record_batch(
                {
                    "row": row_ids.take(np.repeat(np.arange(len(row_ids)), row_sizes)),
                    "column": self.columns[column],
                    "value": value,
                    "fitted": np.einsum(
                        "ij,ij->j", loadings, self.factors.T.take(column, axis=1)
                    ),
                }
            )

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Unpack each block into row ids, row sizes, and per-cell column indices and values."""
        for batch in batches:
            for block in batch.to_struct_array():
                row_ids, row_sizes = block["rows"].values.flatten()
                column_ids = block["columns"].values.field("column").to_numpy()
                local_idx = np.frombuffer(block["places"].as_buffer(), np.int32)
                value = np.frombuffer(block["values"].as_buffer(), np.float64)
                yield row_ids, row_sizes.to_numpy(), np.searchsorted(
                    self.columns, column_ids
                ).take(local_idx), value

    def _fit_rows(
        self, row_sizes: np.ndarray, column: np.ndarray, value: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit the rows and return each cell's row loadings, each cell's weight and the total loss.

        Converged rows leave the active set, so only the cells of unconverged rows are reprocessed.
        """
        factors, weight = self.factors.T.take(column, axis=1), np.ones(len(value))
        all_loadings = np.empty((len(factors), len(row_sizes)))
        all_weights = weight.copy()
        losses = np.full(len(row_sizes), np.inf)
        active_rows, active_cells = np.arange(len(row_sizes)), np.arange(len(value))
        while len(active_rows):
            counts = row_sizes[active_rows]
            sum_by_row = partial(np.add.reduceat, indices=np.cumsum(counts) - counts)
            loadings = _solve(
                _normal_equations(sum_by_row, factors, value, weight), self.ridge
            ).T
            abs_residual = np.abs(
                value - np.einsum("ij,ij->j", loadings.repeat(counts, axis=1), factors)
            )
            clipped = np.minimum(abs_residual, _HUBER_THRESHOLD)
            loss = sum_by_row(clipped * (2 * abs_residual - clipped)) + self.ridge * (
                loadings**2
            ).sum(axis=0)
            is_improving = losses[active_rows] - loss > self.tolerance / 100 * counts
            all_loadings[:, active_rows], losses[active_rows] = loadings, loss
            if not is_improving.all():
                active_rows, remaining_idx = active_rows[is_improving], np.flatnonzero(
                    is_improving.repeat(counts)
                )
                active_cells, factors, value, abs_residual = (
                    arr.take(remaining_idx, axis=-1)
                    for arr in (active_cells, factors, value, abs_residual)
                )
            all_weights[active_cells] = weight = _HUBER_THRESHOLD / np.maximum(
                abs_residual, _HUBER_THRESHOLD
            )
        return all_loadings.repeat(row_sizes, axis=1), all_weights, losses.sum()


def _normal_equations(
    sum_by_group: Callable[[np.ndarray], np.ndarray],
    predictors: np.ndarray,
    value: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    """Build the augmented matrix [X'WX | X'Wy] per group of cells, using the symmetry of X'WX."""
    terms, sums = [*predictors, value], []
    for i, weighted in enumerate(predictors * weight):
        lower_triangle = [previous_row[i] for previous_row in sums]
        sums.append(
            lower_triangle + [sum_by_group(weighted * term) for term in terms[i:]]
        )
    return np.transpose(sums, (2, 0, 1))


def _solve(equations: np.ndarray, ridge: float) -> np.ndarray:
    regularised = equations[..., :-1] + ridge * np.eye(equations.shape[1])
    return np.linalg.solve(regularised, equations[..., -1:])[..., 0]
