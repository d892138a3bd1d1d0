"""Conversions between Arrow list arrays and NumPy matrices, for code that runs on executors."""

import numpy as np
import pyarrow as pa


def to_numpy_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix, mapping null to NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_numpy_vector(column: pa.Array) -> np.ndarray:
    """Convert a column of doubles to a vector, mapping null to NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_arrays(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """Build an Arrow list array from the rows of a matrix, or from consecutive slices of the given lengths."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.append(0, lengths).cumsum(dtype=np.int32), values.ravel()
    )
