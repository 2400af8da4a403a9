"""Apply NumPy functions to the texts of a corpus in size-bounded slices, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.llm.columns import text_or_empty

MAX_SLICE_ROWS = 4096


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.LargeStringArray], Sequence],
    schema: str,
    *,
    carry: Sequence[Column | str] = ("doc_id",),
    slice_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``func`` to the texts of ``docs``, returning one output row per input row.

    The output has the ``carry`` columns followed by the ``schema`` columns returned by ``func``.
    ``func`` receives non-null, valid UTF-8: up to :data:`MAX_SLICE_ROWS` texts totalling at most
    ``slice_bytes``, or a single text that exceeds that limit.
    """
    input_df = docs.select(*carry, valid_utf8_text())
    output_schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *carry_columns, texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch([*carry_columns, *func(texts)], schema=arrow_schema)

    return input_df.mapInArrow(process_batches, output_schema)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield the columns of ``batches``, sliced to the limits in :func:`map_texts`. The text column must be last."""
    for batch in batches:
        for rows in iter_bounded_slices(
            pc.binary_length(batch.columns[-1]).to_numpy(), slice_bytes, MAX_SLICE_ROWS
        ):
            *other_columns, texts = batch[rows].columns
            yield [*other_columns, texts.cast(pa.large_string())]
        # Arrow's allocator would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices bounded by ``max_size`` and ``max_items``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        n_fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right"))
            - 1
            - start
        )
        stop = start + max(1, min(n_fitting, max_items or n_fitting))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def texts_to_bytes(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and the text offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build an Arrow string array from the bytes of ``data`` between consecutive ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def texts_to_code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts``, and the text offsets."""
    concatenated = texts_to_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or ``len(sorted_keys)`` if it is not found."""
    indices = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices
