"""Numpy helpers for the tasks that work on blocks of factor vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix of doubles, with NaN for null."""
    cells = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return cells.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays, with null for NaN."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, one row per point and one column per other point."""
    distances = points @ (-2 * others.T)
    distances += np.einsum("ij,ij->i", others, others)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    return np.maximum(distances, 0, out=distances)


def sum_by_label(
    points: np.ndarray, labels: np.ndarray, label_count: int
) -> np.ndarray:
    """The sum of the points of each label."""
    return np.column_stack(
        [np.bincount(labels, column, label_count) for column in points.T]
    )
