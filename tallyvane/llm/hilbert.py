"""Map vectors to indices on randomly projected and shifted Hilbert curves."""

import numpy as np

from tallyvane.llm.vectors import normalise_rows

# Projected dimensions per curve and bits per dimension, sized so that an index fits in one long.
DIMENSIONS = 12
BITS = 5


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of integer coordinates below ``2**bits``.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


class HilbertCurves:
    """Randomized sort orders that tend to place vectors with a large inner product close together.

    An extra coordinate gives all data vectors the same norm and is zero for queries. This reduces
    maximum inner product search to nearest-neighbour search (Neyshabur and Srebro, 2015). Each
    curve has its own random projection, standardized on ``sample``, and its own random shift.
    """

    def __init__(self, sample: np.ndarray, max_norm: float, n_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        self.max_norm = max_norm
        self.projections = rng.standard_normal(
            (n_curves, sample.shape[1] + 1, DIMENSIONS)
        )
        self.shifts = rng.uniform(0, 0.5, (n_curves, 1, DIMENSIONS))
        projected = self._lift(sample, np.zeros(len(sample), bool)) @ self.projections
        self.centres = projected.mean(axis=1, keepdims=True)
        self.spreads = projected.std(axis=1, keepdims=True) + 1e-9

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return Hilbert sort keys, with one row per vector and one column per curve."""
        z_scores = (
            self._lift(vectors, is_query) @ self.projections - self.centres
        ) / self.spreads
        unit_coords = (1 + np.tanh(z_scores / 2)) / 4 + self.shifts
        return np.column_stack(
            [hilbert_index(coords * 2**BITS, BITS) for coords in unit_coords]
        )

    def _lift(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        scaled = np.where(
            is_query[:, None], normalise_rows(vectors), vectors / self.max_norm
        )
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
