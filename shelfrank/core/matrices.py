"""Vectorized NumPy operations on DataFrames, run on the executors one Arrow batch at a time.

Spark's higher-order array functions interpret a lambda per element, so vector products are much faster in NumPy.
All vectors in a DataFrame must have the same dimension and no nulls; ``functions.vectors.is_valid_vector`` checks this.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructField, StructType

from shelfrank.core.scratch import cached

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array]


@dataclass(frozen=True)
class PackedRows:
    """Rows cached on the executors as serialized Arrow batches, to avoid converting them on every pass."""

    blocks: DataFrame

    def mapInArrow(self, func: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Apply ``DataFrame.mapInArrow`` to the deserialized rows."""

        def deserialize(batches: Batches) -> Batches:
            for batch in batches:
                for block in batch["block"]:
                    yield from pa.ipc.open_stream(block.as_buffer())

        return self.blocks.mapInArrow(
            lambda batches: func(deserialize(batches)), schema
        )


@dataclass(frozen=True)
class FlatRows:
    """Rows whose ``embedding`` is stored as binary in Spark and decoded to an array of type ``kind`` inside tasks.

    Spark reads, writes and groups arrays element by element, but handles a binary value as a single unit.
    """

    rows: DataFrame
    kind: ArrayType

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Encode the embeddings as binary. Arrays may be null or vary in length, but must not contain nulls."""

        def encode(arrays: pa.Array) -> pa.Array:
            elements = arrays.flatten().to_numpy()
            end_offsets = (
                np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())
                * elements.itemsize
            )
            buffers = [
                arrays.is_valid().buffers()[1],
                pa.py_buffer(np.append(0, end_offsets)),
                pa.py_buffer(elements),
            ]
            return pa.Array.from_buffers(pa.large_binary(), len(arrays), buffers).cast(
                pa.binary()
            )

        encoded = rows.mapInArrow(
            lambda batches: _convert_embeddings(batches, encode),
            _with_embedding_type(rows.schema, BinaryType()),
        )
        return cls(encoded, rows.schema["embedding"].dataType)

    @property
    def schema(self) -> StructType:
        """The decoded schema, with ``embedding`` as an array."""
        return _with_embedding_type(self.rows.schema, self.kind)

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Self:
        """Apply ``func`` as in ``DataFrame.transform``. It must not access the vectors' elements."""
        return replace(self, rows=func(self.rows, *args))

    def select(self, *columns: Column | str) -> Self:
        """Select columns as in ``DataFrame.select``."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> Self:
        """Filter rows as in ``DataFrame.where``."""
        return replace(self, rows=self.rows.where(condition))

    def mapInArrow(
        self, func: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Apply ``DataFrame.mapInArrow`` with the embeddings decoded to arrays."""
        dtype = np.dtype(to_arrow_type(self.kind.elementType).to_pandas_dtype())

        def decode(values: pa.Array) -> pa.Array:
            values = values.cast(pa.binary())
            _, byte_offsets, data = values.buffers()
            offsets = (
                np.frombuffer(
                    byte_offsets, np.int32, len(values) + 1, 4 * values.offset
                )
                // dtype.itemsize
            )
            elements = np.frombuffer(data or b"", dtype, offsets[-1])
            return pa.ListArray.from_arrays(offsets, elements, mask=values.is_null())

        return self.rows.mapInArrow(
            lambda batches: func(_convert_embeddings(batches, decode)), schema
        )


@contextmanager
def packed(rows: DataFrame | FlatRows) -> Iterator[PackedRows]:
    """Cache the rows as :class:`PackedRows`. Lost partitions are recomputed."""

    def serialize(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    with cached(rows.mapInArrow(serialize, "block binary")) as blocks:
        yield PackedRows(blocks)


def as_matrix(
    arrays: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy().reshape(len(arrays), -1).astype(dtype)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def dot_products(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products between ``vectors`` and a small set of ``other_vectors``.

    Avoids BLAS, which may round a row differently depending on its position in the batch, so that identical vectors
    get identical results and exact ties are preserved.
    """
    return np.einsum("ij,kj->ik", vectors, other_vectors)


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(squared_lengths(vectors))
    return vectors / np.where(norms > 0, norms, 1.0)[:, None]


def sum_by_label(values: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows of ``values`` for each label from 0 to ``n_labels - 1``."""
    n_cols = values.shape[1]
    flat_indices = (labels[:, None] * n_cols + np.arange(n_cols)).ravel()
    return np.bincount(flat_indices, values.ravel(), n_labels * n_cols).reshape(
        n_labels, n_cols
    )


def map_batches(
    rows: DataFrame | FlatRows,
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` followed by the columns from ``func(batch)``, declared as DDL in ``added_schema``."""
    schema = StructType(
        [
            *(rows.schema[name] for name in keep_cols),
            *StructType.fromDDL(added_schema).fields,
        ]
    )
    output_cols = schema.names
    passthrough_cols = list(keep_cols)

    def map_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *func(batch)],
                names=output_cols,
            )

    return rows.mapInArrow(map_partition, schema)


def map_vectors(
    rows: DataFrame | FlatRows,
    func: Callable[[np.ndarray, pa.RecordBatch], Columns],
    added_schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` also receives the batch's ``embedding`` column as a matrix."""
    return map_batches(
        rows,
        lambda batch: func(as_matrix(batch["embedding"]), batch),
        added_schema,
        keep_cols,
    )


def sum_batches(
    rows: DataFrame | PackedRows | FlatRows,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``func(batch)``, an array of the given shape, over all batches.

    Each task computes a partial sum and Spark aggregates these element-wise, so only one array is collected.
    """

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(map(func, filter(len, batches)), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            [nonzero_indices, partial_sum[nonzero_indices]], names=["cell", "amount"]
        )

    sums = (
        rows.mapInArrow(sum_partition, "cell bigint, amount double")
        .groupBy("cell")
        .agg(F.sum("amount"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def sum_vectors(
    rows: DataFrame | PackedRows | FlatRows,
    func: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like :func:`sum_batches`, but ``func`` also receives the batch's ``embedding`` column as a matrix."""
    return sum_batches(
        rows, lambda batch: func(as_matrix(batch["embedding"]), batch), shape
    )


def _convert_embeddings(
    batches: Batches, convert: Callable[[pa.Array], pa.Array]
) -> Batches:
    for batch in filter(len, batches):
        yield batch.set_column(
            batch.schema.get_field_index("embedding"),
            "embedding",
            convert(batch["embedding"]),
        )


def _with_embedding_type(schema: StructType, data_type: DataType) -> StructType:
    return StructType(
        [
            StructField(field.name, data_type) if field.name == "embedding" else field
            for field in schema
        ]
    )
