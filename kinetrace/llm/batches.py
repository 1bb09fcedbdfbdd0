"""Arrow and NumPy helpers for processing text within tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinetrace.llm.corpus import text_or_empty, expand_struct

CHUNK_BYTES = 2 << 20


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous row slices whose total size, excluding the last row, is at most ``target_size``."""
    weights = sizes.astype(np.int64) + 1
    chunk_ids = (np.cumsum(weights) - weights) // target_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``column``, which must be non-null."""
    for batch in batches:
        for row_slice in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def add_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Sequence],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_fn`` to chunks of about ``limit`` bytes of text."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def process_chunk(texts: pa.Array) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(metrics_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        ranges = chunk_ranges(pc.binary_length(texts).to_numpy(), limit)
        return pa.chunked_array(
            [process_chunk(texts[rows]) for rows in ranges], pa.struct(fields)
        ).combine_chunks()

    return expand_struct(docs, arrow_udf(process_batch, struct_type)(text_or_empty()))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        flat_tokens = tokens.flatten()
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        encoded = flat_tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert subarray lengths to start offsets, followed by the end offset of the last subarray."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the subarray that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric subarray into one binary value, which Spark transfers much faster than an array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by ``pack_arrays`` into its values and offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = packed.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
