"""Streaming sinks that write to workspace tables with exactly-once semantics.

Spark checkpoints the input of each micro-batch before running it, and replays an unfinished
batch with the same batch ID. Table writes are idempotent per batch ID, so a restarted stream
resumes without losing or duplicating rows.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caseload.errors import DataError
from caseload.runtime import temporary_settings
from caseload.sources.folders import matching_paths
from caseload.sources.workspace import Workspace

# For state with a few thousand keys. Spark commits every state partition in every batch, even if empty.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

# For state that grows with the input and would exceed the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on start and must not pick up another query's overrides.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled jobs. With
    `watch_every`, such as '1 minute', it polls for new files until stopped. `files_per_batch` caps
    the micro-batch size, so little work is lost if a large backlog is interrupted.
    """

    files_per_batch: int | None = 10_000
    watch_every: str | None = None


AVAILABLE_NOW = Pace()


def run_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
    output_mode: str = "append",
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Call `write_batch` with each micro-batch and its ID, blocking until the query terminates.

    `spark_conf` applies only to this query; the session config is restored once it has started.
    """
    checkpoint_path = workspace.path(f"checkpoints/{table_name}")
    if (
        not matching_paths(workspace.spark, checkpoint_path)
        and workspace.table(table_name).exists()
    ):
        raise DataError(
            f"{checkpoint_path} is gone, so new batches would be taken for old ones"
        )
    trigger = (
        {"processingTime": trigger_config.watch_every}
        if trigger_config.watch_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, temporary_settings(
        stream_df.sparkSession, spark_conf or {}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_result(
    workspace: Workspace, table_name: str, template_df: DataFrame
) -> DataFrame:
    """Read the sink table, or return an empty DataFrame with `template_df`'s schema if none exists yet."""
    table = workspace.table(table_name)
    return (
        table.read()
        if table.exists()
        else workspace.spark.createDataFrame([], template_df.schema)
    )


def append_rows(
    stream_df: DataFrame, workspace: Workspace, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Append a stateless stream to a table and return the table."""
    run_batches(
        stream_df,
        workspace,
        table_name,
        workspace.table(table_name).append,
        trigger_config,
    )
    return read_result(workspace, table_name, stream_df)


def upsert_groups(
    aggregated_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    keys: Sequence[str],
    trigger_config: Pace,
    spark_conf: Mapping[str, str] = SMALL_STATE_CONF,
) -> DataFrame:
    """Upsert a streaming aggregation into a table, writing only the groups that changed."""
    table = workspace.table(table_name)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already written, but Spark only commits its state if the batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(updates_df, batch_id, keys)

    run_batches(
        aggregated_df,
        workspace,
        table_name,
        write_batch,
        trigger_config,
        "update",
        spark_conf,
    )
    return read_result(workspace, table_name, aggregated_df)
