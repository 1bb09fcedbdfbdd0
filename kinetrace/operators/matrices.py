"""Convert between Arrow columns and NumPy matrices inside Spark tasks.

A vector column holds arrays, or sparse MLlib vectors when most features are counts that are usually 0.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

_VECTOR_FIELDS = list(to_arrow_type(VectorUDT.sqlType()))

# Maximum number of matrix cells per batch of rows, including zeros.
_BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: row ``i`` has the ``columns`` and ``values`` in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_entries(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple
    ) -> "SparseRows":
        """Build a matrix from coordinate (COO) entries in any order, dropping zeros."""
        order = (rows * shape[1] + columns).argsort()
        order = order[values[order] != 0]
        return cls(
            rows[order].searchsorted(np.arange(shape[0] + 1)),
            columns[order],
            values[order],
            shape[1],
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of rows and columns."""
        return len(self), self.width

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice | np.ndarray) -> "SparseRows":
        sizes = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[:-1][rows], sizes)
        return SparseRows(
            np.append(0, sizes.cumsum()),
            self.columns[indices],
            self.values[indices],
            self.width,
        )

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        rows = self.rows
        product = np.empty((other.shape[1], len(self)))
        for sums, column in zip(product, other.T):
            sums[:] = np.bincount(rows, column[self.columns] * self.values, len(self))
        return product.T

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.arange(len(self)).repeat(np.diff(self.offsets))

    def to_vectors(self) -> pa.Array:
        """Convert the rows to an Arrow column of sparse MLlib vectors."""
        offsets = self.offsets.astype(np.int32)
        fields = _VECTOR_FIELDS
        lists = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (self.columns, self.values)
        )
        parts = pa.repeat(0, len(self)), pa.repeat(self.width, len(self)), *lists
        return pa.StructArray.from_arrays(
            [part.cast(field.type) for part, field in zip(parts, fields)], fields=fields
        )


Matrix = np.ndarray | SparseRows


def is_sparse(rows: DataFrame) -> bool:
    """Return whether ``features`` holds MLlib vectors rather than arrays."""
    return isinstance(rows.schema["features"].dataType, VectorUDT)


def to_rows(vectors: pa.Array | pa.ChunkedArray) -> Matrix:
    """Convert a column of equal-length vectors to a matrix, preserving sparsity. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_struct(vectors.type):
        _, widths, columns, values = vectors.flatten()
        offsets = columns.offsets.to_numpy()
        entries = (lists.flatten().to_numpy() for lists in (columns, values))
        return SparseRows(
            offsets - offsets[0], *entries, widths[0].as_py() if len(widths) else 0
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a dense matrix."""
    return to_dense(to_rows(vectors))


def to_dense(matrix: Matrix, columns: np.ndarray | None = None) -> np.ndarray:
    """Return the selected ``columns`` (default: all) as a dense matrix. Indices must be ascending."""
    columns = np.arange(matrix.shape[1]) if columns is None else columns
    if isinstance(matrix, np.ndarray):
        return (
            matrix if len(columns) == matrix.shape[1] else matrix.take(columns, axis=1)
        )
    positions = np.full(matrix.width, -1)
    positions[columns] = np.arange(len(columns))
    positions = positions[matrix.columns]
    dense = np.zeros((len(matrix), len(columns)))
    dense[matrix.rows[positions >= 0], positions[positions >= 0]] = matrix.values[
        positions >= 0
    ]
    return dense


def to_picklable(matrix: Matrix) -> np.ndarray | tuple:
    """Convert ``matrix`` to a form that a task can pickle without depending on this package."""
    return (
        matrix
        if isinstance(matrix, np.ndarray)
        else (matrix.offsets, matrix.columns, matrix.values, matrix.width)
    )


def from_picklable(payload: np.ndarray | tuple) -> Matrix:
    """Restore a matrix from the output of ``to_picklable``."""
    return payload if isinstance(payload, np.ndarray) else SparseRows(*payload)


def non_empty_columns(matrix: Matrix) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the columns with stored entries, and those columns as a dense matrix."""
    columns = (
        np.arange(matrix.shape[1])
        if isinstance(matrix, np.ndarray)
        else np.bincount(matrix.columns).nonzero()[0]
    )
    return columns, to_dense(matrix, columns)


def map_values(func: Callable[[np.ndarray], np.ndarray], matrix: Matrix) -> Matrix:
    """Apply ``func`` element-wise. It must map 0 to 0."""
    return (
        func(matrix)
        if isinstance(matrix, np.ndarray)
        else replace(matrix, values=func(matrix.values))
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise a matrix to a binary column, which Spark transfers much faster than arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a matrix from a non-empty binary column produced by ``pack_rows``."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return values.reshape(len(packed), len(values) // len(packed))


def row_ranges(row_count: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``step`` rows, to keep temporary arrays small."""
    return (
        slice(start, min(start + step, row_count))
        for start in range(0, row_count, step)
    )


def rows_per_batch(width: int) -> int:
    """Return how many rows of ``width`` cells fit within the batch size limit (at least one)."""
    return max(_BATCH_CELLS // max(width, 1), 1)


def split_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that none exceeds ``rows_per_batch(width)`` rows."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in row_ranges(len(batch), rows_per_batch(width))
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Greedily combine ``batches`` into tables of up to ``max_rows`` rows, splitting oversized batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in (
        source[row_slice]
        for source in batches
        for row_slice in row_ranges(len(source), max_rows)
    ):
        if sum(map(len, buffer)) + len(batch) > max_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_exact(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of exactly ``batch_size`` rows. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        end = len(table) - len(table) % batch_size
        yield from (table[row_slice] for row_slice in row_ranges(end, batch_size))
        buffer = [remainder for remainder in table[end:].to_batches() if len(remainder)]
    if buffer:
        yield pa.Table.from_batches(buffer)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return (starts - sizes.cumsum() + sizes).repeat(sizes) + np.arange(sizes.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def map_matrix(
    func: Callable[[Matrix], np.ndarray], column: str, element_type: str = "double"
) -> Column:
    """Apply the matrix-to-matrix ``func`` to the vectors in ``column``, in batches of bounded size."""

    def apply(vectors: pa.Array) -> pa.Array:
        matrix = to_rows(vectors)
        row_slices = row_ranges(len(matrix), rows_per_batch(matrix.shape[1]))
        return to_lists(
            np.vstack([func(matrix[row_slice]) for row_slice in row_slices])
        )

    return arrow_udf(apply, f"array<{element_type}>")(column)
