"""Process a DataFrame's `features` column with NumPy, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseload.schema import to_ddl


def map_feature_batches(
    df: DataFrame,
    keep_cols: Sequence[str],
    output_types: Mapping[str, str],
    compute: Callable[[np.ndarray], Sequence[pa.Array | np.ndarray]],
    min_batch_rows: int = 1,
) -> DataFrame:
    """Apply `compute` to each batch's feature matrix and return `keep_cols` plus its output.

    `output_types` maps the computed columns to their types. Batches are coalesced to at least
    `min_batch_rows` rows where possible. Requires no shuffle and supports streaming DataFrames.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, min_batch_rows):
            columns = [
                *batch.select(keep_cols).columns,
                *compute(to_feature_matrix(batch)),
            ]
            yield pa.record_batch(columns, names=[*keep_cols, *output_types])

    types = dict(df.dtypes)
    input_df = df.selectExpr(*dict.fromkeys([*keep_cols, "features"]))
    return input_df.mapInArrow(
        process_batches,
        to_ddl({**{column: types[column] for column in keep_cols}, **output_types}),
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_rows` to amortize per-tree overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the `features` column to a matrix of shape (features, rows), with NaN for null."""
    values = batch["features"].flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(batch), -1).T)


def as_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to one array of doubles per case; the inverse of `to_feature_matrix`."""
    width, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def as_binary_column(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a byte matrix of shape (width, rows) to one binary value per case."""
    width, num_rows = matrix.shape
    buffer = pa.py_buffer(matrix.T.tobytes())
    return pa.Array.from_buffers(pa.binary(width), num_rows, [None, buffer]).cast(
        pa.binary()
    )
