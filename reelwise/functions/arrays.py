"""NumPy and Arrow helpers for code that runs inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum cells per padded batch in `iter_padded_runs`; small enough to fit in the CPU cache.
MAX_PADDED_CELLS = 1 << 16

# Maximum elements per batched linear algebra step, also sized for the CPU cache.
MAX_BATCH_ELEMENTS = 1 << 18

# Below this batch size, it is faster to solve linear systems individually.
_MIN_BATCH_SYSTEMS = 100


def flatten_lists(list_array: pa.Array) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return list_array.flatten().to_numpy()


def lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list in a list column."""
    return list_array.value_lengths().to_numpy().astype(np.int64)


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return flatten_lists(list_array).reshape(
        len(list_array), len(list_array[0]) if len(list_array) else 0
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.Array:
    """Build a list column by splitting ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )


def to_record_batch(**columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    """Build a record batch from the given columns; a matrix becomes a column with one list per row."""

    def convert(values):
        if isinstance(values, np.ndarray) and values.ndim == 2:
            return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
        return values

    return pa.record_batch({name: convert(values) for name, values in columns.items()})


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert an Arrow table to a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in ``ids``, or -1 if it is missing."""
    return (
        pc.index_in(lookup_ids, pa.array(ids)).fill_null(-1).to_numpy().astype(np.intp)
    )


def factorize(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    unique_ids = np.sort(pc.unique(ids).to_numpy())
    return unique_ids, find_indices(unique_ids, ids)


def get_run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous runs of the given sizes."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` of all runs."""
    return np.arange(sizes.sum()) + np.repeat(starts - get_run_offsets(sizes), sizes)


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of each run of ``values``, or 0 for an empty run."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(sizes), *values.shape[1:]), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, get_run_offsets(sizes)[sizes > 0], dtype=dtype
    )
    return sums


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def iter_padded_runs(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group the runs of a flat array into padded 2-D batches for vectorized processing.

    Yields ``(run_ids, indices, mask)`` for runs of similar size: the run numbers, one row of
    flat-array indices per run, and a mask that is True for real elements and False for padding.
    """
    order = np.flatnonzero(sizes)
    if not len(order):
        return
    order = order[np.argsort(sizes[order], kind="stable")]
    size_buckets = np.ceil(2 * np.log2(sizes[order]))
    for bucket_runs in np.split(order, np.flatnonzero(np.diff(size_buckets)) + 1):
        offsets = np.arange(sizes[bucket_runs[-1]])
        batch_size = max(1, MAX_PADDED_CELLS // len(offsets))
        for batch_start in range(0, len(bucket_runs), batch_size):
            run_ids = bucket_runs[batch_start : batch_start + batch_size]
            mask = offsets < sizes[run_ids, None]
            yield run_ids, (starts[run_ids, None] + offsets) * mask, mask


def solve_psd_systems(systems: np.ndarray, ridge_penalties: np.ndarray) -> np.ndarray:
    """Solve a stack of small positive semidefinite systems, each with its ridge penalty added to the diagonal.

    Each system is an augmented matrix whose last column is the right-hand side. No pivoting is needed, so
    Gaussian elimination is vectorized across systems, which is several times faster than one LAPACK call each.
    """
    dim = systems.shape[1]
    solutions = np.empty(systems.shape[:2])
    diagonal = np.arange(dim)
    batch_size = max(1, MAX_BATCH_ELEMENTS // (dim * (dim + 1)))
    for batch_start in range(0, len(systems), batch_size):
        batch_slice = slice(batch_start, batch_start + batch_size)
        augmented = systems[batch_slice].transpose(1, 2, 0).copy()
        augmented[diagonal, diagonal] += ridge_penalties[batch_slice]
        if augmented.shape[2] < _MIN_BATCH_SYSTEMS:
            solutions[batch_slice] = np.linalg.solve(
                augmented[:, :-1].T, augmented[:, -1].T[..., None]
            )[..., 0]
            continue
        pivots = augmented.diagonal().T
        unknowns = augmented[:, -1]
        for i in range(1, dim):
            augmented[i, i:] -= np.einsum(
                "ks,kjs->js", augmented[:i, i] / pivots[:i], augmented[:i, i:]
            )
        for i in reversed(range(dim)):
            unknowns[i] /= pivots[i]
            unknowns[:i] -= augmented[:i, i] * unknowns[i]
        solutions[batch_slice] = unknowns.T
    return solutions


def find_k_smallest_per_row(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` smallest finite keys.

    Results are ordered by row, then by ascending key. Ties are broken by the lower column index.
    """
    remaining = keys.astype(float)
    row_indices = np.arange(len(keys))
    col_indices = np.full((len(keys), min(k, keys.shape[1])), -1)
    for rank in range(col_indices.shape[1]):
        min_cols = remaining.argmin(axis=1)
        col_indices[:, rank] = np.where(
            remaining[row_indices, min_cols] < np.inf, min_cols, -1
        )
        remaining[row_indices, min_cols] = np.inf
    return np.nonzero(col_indices >= 0)[0], col_indices[col_indices >= 0]


def split_batch_by(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of ``column``, preserving row order within each."""
    batch = batch.sort_by(column)
    _, starts, sizes = np.unique(
        batch[column].to_numpy(), return_index=True, return_counts=True
    )
    for start, size in zip(starts, sizes, strict=True):
        yield batch.slice(start, size)
