"""Read source text files as numbered lines.

Spark's CSV source cannot account for every line: it skips blank ones, takes whatever comes first
as the header and repairs broken quotes. Files are therefore read as text. They stay splittable, so
a large file is read by many tasks. Lines end in LF or CRLF; any other CR is part of the line.

A source system may also export a file in parallel, as a `file_name=<name>` directory of part files
that each begin with the header. All parts then use that name as their `file_name`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.sql_text import literal, over
from caseload.operators.lookup import Lookup
from caseload.runtime import create_local_df
from caseload.sources.folders import list_hidden_paths, stored_meanwhile

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
IS_HEADER = "(line_no = 1)"
HEADER_TEXT = f"regexp_replace(line_text, {literal('^' + BYTE_ORDER_MARK)}, '')"

# A line's position within its input split, which a task can compute independently of other splits.
_SPLIT_KEY = ["file_path", "split_start"]
POSITION_COLUMNS = [*_SPLIT_KEY, "split_line", "file_name"]
IS_FIRST_LINE = "(split_start = 0 AND split_line = 1)"

_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, a glob pattern or a directory, including subdirectories."""
    return _with_file_metadata(spark.read.text(str(path), **_READ_OPTIONS))


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `scan_files`. Each micro-batch contains whole files."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(str(path), **_READ_OPTIONS))


def skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each `file_path` that a scan skips because its name begins with `_` or `.`."""
    return create_local_df(
        spark, zip(list_hidden_paths(spark, path)), {"file_path": "string"}
    ).coalesce(1)


def with_line_positions(scanned: DataFrame) -> DataFrame:
    """Populate `POSITION_COLUMNS` by numbering the lines of each split in read order."""
    position_udf = F.arrow_udf(
        _number_lines_in_splits, "split_line long, file_name string"
    ).asNondeterministic()
    return scanned.withColumn("place", position_udf(*_SPLIT_KEY)).selectExpr(
        "* EXCEPT (place)", "place.*"
    )


def with_line_numbers(subset: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` and a global `line_id` to a subset of lines with position columns.

    The id is sequential across all files in path order. The lines themselves are never sorted: the
    windows run over one row per split, which is 128 MB of text by default.
    """
    offsets = (
        all_lines.groupBy(*_SPLIT_KEY)
        .agg(F.expr("max(split_line) AS lines"))
        .selectExpr(
            *_SPLIT_KEY,
            f"sum(lines) {over(['file_path'], 'split_start')} - lines AS no_offset",
            f"sum(lines) {over([], 'file_path, split_start')} - lines AS id_offset",
        )
    )
    exprs = ["split_line + id_offset AS line_id", "split_line + no_offset AS line_no"]
    return (
        Lookup.measure(offsets, _SPLIT_KEY)
        .attach(subset)
        .selectExpr(*exprs, *subset.columns)
    )


@contextmanager
def numbered(scanned: DataFrame) -> Iterator[DataFrame]:
    """Materialise and number all scanned lines for the `with` block. Intended for lookup files."""
    with stored_meanwhile(with_line_positions(scanned)) as lines:
        yield with_line_numbers(lines, lines)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _parse_file_name(encoded_path: str) -> str:
    parent_dir, name = map(unquote, encoded_path.split("/")[-2:])
    return (
        unquote(parent_dir.partition("=")[2])
        if parent_dir.startswith("file_name=")
        else name
    )


def _number_lines_in_splits(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    line_counts: dict[tuple[str, int], int] = {}
    for paths, split_starts in batches:
        files = paths.dictionary_encode()
        changes = np.diff(
            [files.indices.to_numpy(), split_starts.to_numpy()], prepend=-1
        )
        boundaries = np.flatnonzero(changes.any(axis=0)).tolist()
        line_numbers = np.empty(len(paths), np.int64)
        for start, end in zip(boundaries, [*boundaries[1:], len(paths)], strict=True):
            split_key = paths[start].as_py(), split_starts[start].as_py()
            line_numbers[start:end] = line_counts.get(split_key, 0) + np.arange(
                1, end - start + 1
            )
            line_counts[split_key] = line_numbers[end - 1]
        names = pa.array(map(_parse_file_name, files.dictionary.to_pylist())).take(
            files.indices
        )
        yield pa.StructArray.from_arrays(
            [line_numbers, names], ["split_line", "file_name"]
        )
