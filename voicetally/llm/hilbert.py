"""Compute sort keys for vectors using random projections and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

from voicetally.llm.vectors import Axes

# Number of dimensions and bits per coordinate of the hypercube that each curve fills.
CURVE_DIMENSIONS = 15
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell. The first axis of `cells` is the dimension.

    This is a vectorised implementation of Skilling's algorithm (2004).
    """
    cells = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for coordinate in cells:
            invert_mask = (coordinate >> level & 1) * low_mask
            swap_mask = (cells[0] ^ coordinate) & (low_mask ^ invert_mask)
            cells[0] ^= invert_mask | swap_mask
            coordinate ^= swap_mask
    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(cells.shape[1:], np.int64)
    decoded_bit = 0
    for level in reversed(range(bits)):
        for coordinate in cells:
            decoded_bit = decoded_bit ^ (coordinate >> level & 1)
            keys = keys << 1 | decoded_bit
    return keys


@dataclass(frozen=True)
class Curves:
    """Hilbert curves with independent projections and shifts, so each splits different neighbours."""

    axes: Axes
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, axes: Axes, num_curves: int, seed: int) -> "Curves":
        """Sample shifts and orthogonal projections [dimension, curve, axis] scaled to unit spread."""
        rng = np.random.default_rng(seed)
        num_axes = len(axes.mean)
        gaussian = rng.normal(
            size=(num_curves, max(num_axes, CURVE_DIMENSIONS), CURVE_DIMENSIONS)
        )
        projections = np.linalg.qr(gaussian).Q[:, :num_axes].transpose(2, 0, 1)
        projections = projections / np.linalg.norm(
            projections * axes.spread, axis=2, keepdims=True
        )
        return cls(axes, projections, rng.random((CURVE_DIMENSIONS, num_curves, 1)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return keys [curve, vector]. Data spans 75% of each dimension, leaving room for the shift."""
        projected = self.projections @ self.axes.coordinates(vectors).T
        # Approximate the normal CDF to make the values roughly uniform.
        uniform = (1 + np.tanh(0.85 * projected)) / 2
        cells = (0.75 * uniform + 0.25 * self.shifts) * 2**CURVE_BITS
        return hilbert_keys(cells.astype(np.uint8), CURVE_BITS)
