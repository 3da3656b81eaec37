"""Conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start and end offsets of each list in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0 and ending at their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_lists(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    lengths = np.diff(list_offsets(vectors))
    if (lengths != width).any():
        raise ValueError(
            f"expected {width} values per row but found {lengths[lengths != width][0]}"
        )
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(len(vectors), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    n_rows, width = matrix.shape
    return to_lists(np.arange(n_rows + 1) * width, pa.array(matrix.ravel()))


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``; only the last batch may be smaller."""
    pending, n_pending = [], 0
    for batch in batches:
        while n_pending + len(batch) >= batch_size:
            yield pa.concat_batches([*pending, batch[: batch_size - n_pending]])
            batch = batch[batch_size - n_pending :]
            pending = []
            n_pending = 0
        pending.append(batch)
        n_pending += len(batch)
    if n_pending:
        yield pa.concat_batches(pending)


def rowwise_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights`` row by row, so equal rows give bitwise-identical results at any batch position."""
    return np.matmul(rows[:, None, :], weights)[:, 0]


def reuse_freed_memory() -> None:
    """Prime the allocator before a loop that allocates and frees arrays of a few megabytes.

    Page faults otherwise dominate such a loop. Once glibc has freed a block of a given size, it retains smaller blocks
    for reuse instead of returning them to the OS.
    """
    np.empty(30 << 20, np.uint8)
