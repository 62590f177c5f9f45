"""Convert sparse vectors between plain array columns, MLlib vectors and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, unwrap_udt

ENTRY_COLUMNS = ("feature_indices", "feature_values")
# Densify at most this many vectors at a time to bound memory use per task.
DENSE_ROWS = 1024


def to_ml_vector(num_features: int) -> Column:
    """Convert the index and value columns to a sparse MLlib vector named ``features``.

    Spark's built-in conversion only produces dense vectors. This one just wraps the Arrow buffers.
    """
    return compute_ml_vector(
        lambda indices, values: (indices, values), ENTRY_COLUMNS, num_features
    )


def compute_ml_vector(
    func: Callable[..., Iterable[pa.Array]],
    input_columns: Sequence[Column | str],
    num_features: int,
) -> Column:
    """Build a sparse ``features`` vector from the indices and values that ``func`` computes from ``input_columns``."""

    def build_vectors(*columns: pa.Array) -> pa.Array:
        return sparse_vectors(*func(*columns), num_features)

    return as_features(
        arrow_udf(build_vectors, VectorUDT())(*input_columns), num_features
    )


def sparse_vectors(indices: pa.Array, values: pa.Array, num_features: int) -> pa.Array:
    """Pack index and value lists into the Arrow representation of MLlib sparse vectors."""
    sparse_type = np.zeros(len(indices), np.int8)
    size = np.full(len(indices), num_features, np.int32)
    fields = {"type": sparse_type, "size": size, "indices": indices, "values": values}
    return pa.record_batch(fields).to_struct_array()


def as_features(vector: Column, num_features: int) -> Column:
    """Alias a vector column as ``features`` and record its size in the column metadata."""
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": num_features}})


def from_ml_vector() -> list[Column]:
    """Extract the index and value columns from a ``features`` column built by :func:`to_ml_vector`."""
    vector_struct = unwrap_udt("features")
    return [
        vector_struct["indices"].alias("feature_indices"),
        vector_struct["values"].alias("feature_values"),
    ]


def append_dense_features(
    rows: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    dense_features: np.ndarray,
    start_index: int,
) -> list[pa.Array]:
    """Build index and value lists from row-sorted COO entries, appending ``dense_features`` at ``start_index``."""
    num_rows, num_dense = dense_features.shape
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)) + num_dense * np.arange(
        num_rows + 1
    )
    sparse_pos = np.arange(len(rows)) + num_dense * rows
    dense_pos = offsets[1:, None] + np.arange(-num_dense, 0)
    all_indices = np.empty(offsets[-1], np.int32)
    all_values = np.empty(offsets[-1])
    all_indices[sparse_pos], all_indices[dense_pos] = indices, start_index + np.arange(
        num_dense
    )
    all_values[sparse_pos], all_values[dense_pos] = values, dense_features
    return [
        pa.ListArray.from_arrays(offsets.astype(np.int32), flat)
        for flat in (all_indices, all_values)
    ]


def flatten_entries(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten an Arrow batch of sparse vectors into row indices, feature indices and values (COO format)."""
    indices, values = (batch[name] for name in ENTRY_COLUMNS)
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(indices).to_numpy()
    )
    return (
        row_indices,
        pc.list_flatten(indices).to_numpy(),
        pc.list_flatten(values).to_numpy(),
    )


def to_dense_matrix(
    batch: pa.Table | pa.RecordBatch, num_features: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert the index and value columns of an Arrow batch to a dense matrix."""
    row_indices, feature_indices, values = flatten_entries(batch)
    matrix = np.zeros((len(batch), num_features), dtype)
    matrix.ravel()[row_indices * num_features + feature_indices] = values
    return matrix


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_dense(
    func: Callable[[np.ndarray], pa.Array], num_features: int, return_type: str
) -> Column:
    """Convert the index and value columns to dense matrices and apply ``func``, one Arrow batch at a time."""

    def apply_to_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        return apply_dense(func, num_features, indices, values)

    return arrow_udf(apply_to_batch, return_type)(*ENTRY_COLUMNS)


def apply_dense(
    func: Callable[[np.ndarray], pa.Array],
    num_features: int,
    indices: pa.Array,
    values: pa.Array,
) -> pa.Array:
    """Apply ``func`` to one batch in dense chunks of at most ``DENSE_ROWS`` rows. See :func:`map_dense`."""
    batch = pa.record_batch([indices, values], list(ENTRY_COLUMNS))
    chunks = (
        batch.slice(start, DENSE_ROWS)
        for start in range(0, max(len(batch), 1), DENSE_ROWS)
    )
    return pa.concat_arrays(
        [func(to_dense_matrix(chunk, num_features)) for chunk in chunks]
    )


def squared_distances(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between ``points`` and ``reference_points``."""
    distances = points @ reference_points.T
    distances *= -2
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += np.einsum("ij,ij->i", reference_points, reference_points)
    return np.maximum(distances, 0, out=distances)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
