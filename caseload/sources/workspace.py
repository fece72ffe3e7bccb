"""A job's output directory: named tables, data quality reports, and stages that a rerun can skip."""

import hashlib
import json
import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import DataError
from caseload.runtime import run_concurrently
from caseload.sources.folders import new_scratch_path
from caseload.sources.output import OutputTable

log = logging.getLogger(__name__)


class Workspace:
    """Tables under one root; without a root, a new folder under `spark.checkpoint.dir`.

    Every table notes the workspace's `recipe`, a digest of the inputs and settings it was made
    from. That is how a rerun tells a finished stage from a stale one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, recipe: str = ""):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.recipe = recipe

    def depending_on(self, *dependencies: Any) -> "Workspace":
        """Return a workspace at the same root whose fingerprint also covers these JSON values."""
        payload = json.dumps([self.recipe, *dependencies], sort_keys=True)
        return Workspace(
            self.spark, self.root, hashlib.sha256(payload.encode()).hexdigest()
        )

    def path(self, name: str) -> str:
        """Return the path of `name` under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> OutputTable:
        """Return a handle to the named table, which need not exist yet."""
        return OutputTable(self.spark, self.path(name), file_format)

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        return self.table(name).read()

    def write(
        self,
        name: str,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **details: Any,
    ) -> DataFrame:
        """Overwrite a table and read it back, which also truncates the lineage."""
        return self.table(name).replace(rows, {"recipe": self.recipe, **details}, check)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def is_finished(self, *names: str) -> bool:
        """Return whether all these tables have been written with the current fingerprint."""
        tables = map(self.table, names)
        return all(
            t.exists() and t.details().get("recipe") == self.recipe for t in tables
        )

    def stage(self, name: str, run_stage: Callable[..., Any], *args: Any) -> DataFrame:
        """Return the table `name`, first calling `run_stage(workspace, *args)` if missing or stale.

        `run_stage` must write this table last, after all other outputs of the stage.
        """
        if self.is_finished(name):
            log.info("stage %s is finished and is kept", name)
        else:
            log.info("running stage %s", name)
            run_stage(self, *args)
        return self.read(name)

    def report(
        self, name: str, issues: DataFrame, description: str, strict: bool = False
    ) -> DataFrame:
        """Write and return data quality issues. Warn if there are any, or raise in strict mode."""
        written = self.write(name, issues)
        if count := written.count():
            warn_or_raise(f"{description}: {count} listed in {self.path(name)}", strict)
        return written


def warn_or_raise(message: str, strict: bool) -> None:
    """Log a data quality warning, or raise `DataError` in strict mode."""
    if strict:
        raise DataError(message)
    log.warning(message)
