"""Validation, NumPy conversion and principal component analysis (PCA) for embedding vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, mode, size

from voicetally.llm.matrices import sum_over_batches


def is_finite_nonzero(vector: Column) -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)


def split_by_dimension(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into one sub-batch per distinct `vector` length."""
    lengths = batch["vector"].value_lengths()
    return [batch.filter(pc.equal(lengths, length)) for length in lengths.unique()]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray, dim: int) -> np.ndarray:
    """L2-normalize rows, then truncate or zero-pad to `dim`. Resizing never increases distances."""
    matrix = rescale_rows(matrix)
    normalized = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]
    return np.pad(normalized, [(0, 0), (0, dim - normalized.shape[1])])


def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially for identical results across tasks."""
    return np.cumsum(a * b, axis=1)[:, -1]


class Axes(NamedTuple):
    """The mean and principal axes of normalized vectors, ordered by decreasing `spread`."""

    mean: np.ndarray
    rotation: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame) -> "Axes":
        """Fit PCA on a `vector` column of valid vectors, using their most common dimension."""
        dim = vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 1

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            rows = np.vstack(
                [
                    normalize_rows(as_matrix(b["vector"]), dim)
                    for b in split_by_dimension(batch)
                ]
            )
            rows = np.column_stack([rows, np.ones(len(rows))])
            # Integer sums are order-independent, so quantize to make the axes partition-invariant.
            rows = np.rint(rows * 2**10)
            return rows.T @ rows

        gram = sum_over_batches(
            vectors.select("vector"), compute_gram_matrix, (dim + 1, dim + 1)
        )
        moments = gram / max(gram[-1, -1], 1)
        mean = moments[-1, :-1]
        variances, rotation = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        return cls(mean, rotation[:, ::-1].copy(), np.sqrt(variances[::-1].clip(1e-12)))

    def coordinates(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize and centre the rows, then project them onto the principal axes."""
        return (normalize_rows(matrix, len(self.mean)) - self.mean) @ self.rotation
