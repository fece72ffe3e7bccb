"""An output table with atomic, idempotent writes, safe against interrupted or repeated jobs.

Spark's overwrite mode deletes the old data before the new data is committed, and its append mode
duplicates rows on a rerun. Here every write goes to a new subdirectory and is committed by its
manifest. Readers load the latest snapshot and the batches after it. Files are never deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.errors import DataError
from caseload.operators.keyed import keep_max_by_key, replace_keys
from caseload.sources import folders

_MANIFEST = "_manifest.json"
_SNAPSHOT, _BATCH = "snapshot", "batch"
_DELETED = "_deleted"

# Upserted batches are compacted into a snapshot whenever the batch id is a multiple of this.
_BATCHES_PER_SNAPSHOT = 16

# These options preserve whitespace and line breaks in strings. Null is written as an empty field,
# and an empty string as a pair of quotes.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# The CSV reader treats empty fields and `nullValue` as null, so use a sentinel not in the data.
_READ_OPTIONS = {"parquet": {}, "csv": {"nullValue": uuid.uuid4().hex}}


class _Part(NamedTuple):
    number: int
    kind: str
    path: str


class OutputTable:
    """A directory-backed table that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = str(path)
        self._format = file_format

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        """Read the table as of the latest commit, using the schema it was written with."""
        return self._read(self._live_parts())

    def details(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit."""
        return self._manifest(self._live_parts())["details"]

    def replace(
        self,
        df: DataFrame,
        details: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and read the result back.

        `check` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        return self._write(
            df, self.next_number(), _SNAPSHOT, details=details, check=check
        )

    def next_number(self) -> int:
        """Return the batch id after the highest committed one."""
        return max((part.number for part in self._live_parts()), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed. Lists only that batch's directory."""
        return bool(self._finished_parts([batch_id]))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch of rows, unless that batch id has already been committed."""
        if not self.has_batch(batch_id):
            self._write(df, batch_id, _BATCH)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        deleted: DataFrame | None = None,
        details: Mapping[str, Any] | None = None,
    ) -> None:
        """Like `append`, but replace existing rows by key. `df` must have one row per key.

        Keys in `deleted` are removed in the same commit and must not also appear in `df`.
        """
        if not self.has_batch(batch_id):
            if deleted is not None:
                tombstones = deleted.select(*keys, F.lit(True).alias(_DELETED))
                df = df.unionByName(tombstones, allowMissingColumns=True)
            self._write(df, batch_id, _BATCH, keys=keys, details=details)
        if batch_id > 0 and batch_id % _BATCHES_PER_SNAPSHOT == 0:
            self._fold(self._parts_up_to(batch_id))

    def compact(self) -> None:
        """Compact a stream's small batches into one snapshot. Call this between stream runs.

        The snapshot reuses the last batch id, so the stream resumes after it. It would hide a
        late-arriving batch with a lower id, so gaps in the batch ids raise `DataError`.
        """
        parts = self._live_parts()
        if any(later.number > earlier.number + 1 for earlier, later in pairwise(parts)):
            raise DataError(f"the batches of {self.path} do not follow each other")
        self._fold(parts)

    def superseded_folders(self) -> list[str]:
        """List subdirectories that new readers no longer need, for the owner to archive or delete."""
        live_parts = self._live_parts()
        return [part.path for part in self._finished_parts() if part not in live_parts]

    def _read(self, parts: list[_Part]) -> DataFrame:
        manifest = self._manifest(parts)
        fields = [
            f for f in StructType.fromJson(manifest["schema"]) if f.name != _DELETED
        ]
        keys = manifest["keys"]
        paths = [part.path for part in parts]
        if not keys:
            return self._load(StructType(fields), paths)
        schema_with_tombstone = StructType(fields).add(_DELETED, "boolean")
        df, *batches = (self._load(schema_with_tombstone, [path]) for path in paths)
        if batches:
            df = replace_keys(df, _get_latest_rows(batches, keys), keys)
        return df.filter(F.isnull(_DELETED)).drop(_DELETED)

    def _parts_up_to(self, batch_id: int) -> list[_Part]:
        """Return the live parts as of a batch, without listing those before a recent snapshot."""
        parts = self._live_parts(range(batch_id - _BATCHES_PER_SNAPSHOT, batch_id + 1))
        return (
            parts
            if parts[0].kind == _SNAPSHOT
            else self._live_parts(range(batch_id + 1))
        )

    def _fold(self, parts: list[_Part]) -> None:
        if len(parts) > 1:
            manifest = self._manifest(parts)
            keys = manifest["keys"]
            details = manifest["details"]
            self._write(
                self._read(parts),
                parts[-1].number,
                _SNAPSHOT,
                keys=keys,
                details=details,
            )

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        kind: str,
        *,
        keys: Sequence[str] = (),
        details: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        path = f"{self.path}/{batch_id:010d}/{kind}-{uuid.uuid4().hex[:12]}"
        df.write.format(self._format).options(**_FORMAT_OPTIONS[self._format]).save(
            path
        )
        written = self._load(df.schema, [path])
        if check:
            check(written)
        manifest = {
            "schema": df.schema.jsonValue(),
            "keys": keys,
            "details": details or {},
        }
        folders.publish_text(self.spark, f"{path}/{_MANIFEST}", json.dumps(manifest))
        return written

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(self._format).options(
            **_FORMAT_OPTIONS[self._format]
        )
        return reader.options(**_READ_OPTIONS[self._format]).schema(schema).load(paths)

    def _finished_parts(self, batch_ids: Iterable[int] = ()) -> list[_Part]:
        """List the committed parts for the given batch ids, or for all batches by default."""
        pattern = ",".join(f"{batch_id:010d}" for batch_id in batch_ids) or "[0-9]*"
        manifest_glob = f"{self.path}/{{{pattern}}}/*-*/{_MANIFEST}"
        parts = []
        for manifest_path in folders.matching_paths(self.spark, manifest_glob):
            path = manifest_path.removesuffix(f"/{_MANIFEST}")
            _, batch_id, name = path.rsplit("/", 2)
            parts.append(_Part(int(batch_id), name.partition("-")[0], path))
        return sorted(parts, key=lambda part: (part.number, part.kind == _SNAPSHOT))

    def _live_parts(self, batch_ids: Iterable[int] = ()) -> list[_Part]:
        parts = self._finished_parts(batch_ids)
        snapshot_indices = [
            index for index, part in enumerate(parts) if part.kind == _SNAPSHOT
        ]
        return parts[max(snapshot_indices, default=0) :]

    def _manifest(self, parts: list[_Part]) -> dict[str, Any]:
        if not parts:
            raise FileNotFoundError(f"no finished table in {self.path}")
        return json.loads(
            folders.read_text(self.spark, f"{parts[-1].path}/{_MANIFEST}")
        )


def _get_latest_rows(batches: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Deduplicate batches by key, keeping the row from the latest batch that contains each key."""
    if len(batches) == 1:
        return batches[0]
    numbered = (
        df.withColumn("_batch", F.lit(index)) for index, df in enumerate(batches)
    )
    return keep_max_by_key(reduce(DataFrame.union, numbered), keys, ["_batch"]).drop(
        "_batch"
    )
