"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty((0, 0))
    lengths = np.diff(column.offsets.to_numpy())
    if column.null_count or lengths.min() != lengths.max():
        raise ValueError("vectors must be present and of equal length")
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(column), lengths[0])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive record batches into non-empty tables of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_by(table: pa.Table, key_col: str) -> Iterator[tuple[pa.Scalar, pa.Table]]:
    """Group by a non-null key column and yield ``(key, rows)`` pairs, preserving row order."""
    if not table.num_rows:
        return
    encoded = table[key_col].combine_chunks().dictionary_encode()
    if len(encoded.dictionary) == 1 and not encoded.null_count:
        yield encoded.dictionary[0], table
        return
    # Combine chunks once; otherwise take() would concatenate them again for every key.
    table = table.combine_chunks()
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for key, indices in zip(encoded.dictionary, groups):
        yield key, table.take(indices)


def slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` (minimum 1) that cover ``range(length)``."""
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, length, size))


def deterministic_matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``a @ b`` so that identical rows of ``a`` give identical results at any position.

    BLAS uses a different summation order for remainder rows and columns, so both are padded.
    """
    n_rows, n_cols = len(a), b.shape[1]
    if n_rows % 8:
        a = np.vstack([a, np.zeros((-n_rows % 8, a.shape[1]), a.dtype)])
    if n_cols % 8:
        b = np.hstack([b, np.zeros((len(b), -n_cols % 8))])
    return (a @ b)[:n_rows, :n_cols]


def symmetric_dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products, summing in coordinate order for bitwise symmetry."""
    total = np.zeros((len(a), len(b)))
    for u, v in zip(a.T, np.ascontiguousarray(b.T)):
        total += u[:, None] * v
    return total


def exact_sq_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by subtraction: symmetric, and 0 for identical points."""
    total = np.zeros((len(a), len(b)))
    for u, v in zip(a.T, np.ascontiguousarray(b.T)):
        difference = u[:, None] - v
        total += np.square(difference, out=difference)
    return total


def round_to_decimals(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round to ``decimals`` places, skipping values too large to have a fractional part."""
    with np.errstate(over="ignore"):
        return np.where(np.abs(values) < 2.0**52, np.round(values, decimals), values)
