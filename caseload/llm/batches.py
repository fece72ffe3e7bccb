"""Helpers for processing whole texts on executors in Arrow slices of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from caseload.llm.frames import column, unique_column_name

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`. Segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert texts to UTF-8 bytes, treating null as an empty string."""
    values = texts.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield texts as binary slices of about `limit` bytes, without splitting any text."""
    values = as_bytes(texts)
    for row_slice in slice_by_size(pc.binary_length(values).to_numpy(), limit):
        yield values[row_slice]


def flatten_binary(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, along with the value offsets."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from flat bytes and offsets; the inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null as an empty list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_strings(values: pa.LargeBinaryArray, errors: str = "replace") -> list[str]:
    """Decode UTF-8 values."""
    return [
        value.decode(errors=errors) for value in values.to_numpy(zero_copy_only=False)
    ]


def with_text_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.LargeBinaryArray], Sequence[Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in `schema` by applying `compute` to each slice of texts.

    Only the text column is sent to Python, and only once, regardless of downstream filters.
    Existing columns with the same names are replaced.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                columns = zip(compute(texts), fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in columns
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    derived = F.arrow_udf(process_batches, result_type)(column(text_col).cast("string"))
    temp_col = unique_column_name(df, "derived")
    # The optimizer duplicates a projected UDF into downstream filters; a generator prevents that.
    result_df = df.select("*", F.explode(F.array(derived)).alias(temp_col)).drop(
        *result_type.names
    )
    return result_df.select("*", f"{temp_col}.*").drop(temp_col)


class WorkerSingleton:
    """An object built lazily from broadcast data and cached once per Python worker."""

    def __init__(
        self, spark: SparkSession, data: Any, factory: Callable[[Any], Any]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = factory

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["data"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no job will need the object again."""
        self._shared.destroy()


class BoundedCache:
    """A memory-bounded cache for an expensive function of byte strings.

    When full, it evicts the newer half, since frequent words tend to appear early in natural text.
    """

    def __init__(
        self,
        compute: Callable[[pa.LargeBinaryArray], pa.Array],
        max_bytes: int = 24 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        empty_keys = pa.array([], pa.large_binary())
        self._held = empty_keys, compute(empty_keys)

    def __call__(self, lookup_keys: pa.LargeBinaryArray) -> pa.Array:
        """Return the result for each key, computing cache misses. Keys must be distinct."""
        keys, values = self._held
        lookup_indices = (
            pc.index_in(keys, value_set=lookup_keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(lookup_indices >= 0)
        cache_indices = np.full(len(lookup_keys), -1)
        cache_indices[lookup_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(keys) + np.arange(len(misses))
        new_keys = lookup_keys.take(misses)
        values = pa.concat_arrays([values, self._compute(new_keys)])
        keys = pa.concat_arrays([keys, new_keys])

        cache_size = len(keys)
        while (
            cache_size
            and keys[:cache_size].nbytes + values[:cache_size].nbytes > self._max_bytes
        ):
            cache_size //= 2
        self._held = keys[:cache_size], values[:cache_size]
        return values.take(cache_indices)
