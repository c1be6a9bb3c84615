"""Helpers for chunking NumPy arrays within tasks and summing them across tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def iter_chunks(items: Sequence, size: int) -> Iterator[Sequence]:
    """Yield `items` in chunks of at most `size` to bound memory usage."""
    return (items[start : start + size] for start in range(0, len(items), size))


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch of `df` and sum the results.

    Each task computes a partial sum and Spark aggregates these element-wise, so only one array
    of `shape` is collected, regardless of the number of rows and tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "value": partial_sum[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
