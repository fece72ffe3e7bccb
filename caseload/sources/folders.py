"""File system helpers built on the Hadoop API, so they work on any storage that Spark supports."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caseload.runtime import get_parallelism, temporary_settings

# Commit markers and metadata files that Spark and Hadoop write alongside the data.
_COMMIT_MARKER = re.compile(r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)(/|$)")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_pattern) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the hidden paths that Spark's readers skip, excluding commit markers."""
    hidden, level_glob = [], str(folder).rstrip("/")
    file_system = resolve_hadoop_path(spark, level_glob)[0]
    while file_system.globStatus(resolve_hadoop_path(spark, f"{level_glob}/*")[1]):
        hidden += matching_paths(spark, f"{level_glob}/[_.]*")
        level_glob += "/*"
    is_partition = re.compile(r"/_[^/]*=[^/]*$").search
    return [
        path
        for path in hidden
        if not _COMMIT_MARKER.search(path) and not is_partition(path)
    ]


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every data file at or under the paths."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([str(path) for path in paths]).coalesce(get_parallelism(spark))
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return "{} files, digest {}".format(*files.selectExpr("count(*)", digest).first())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that `spark.checkpoint.dir` names, made ready for `checkpoint()`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="caseload-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/caseload-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to a new Parquet directory (a scratch path by default) and read them back.

    This truncates the lineage, and the data survives executor loss.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise rows in a scratch directory that is deleted when the `with` block exits."""
    scratch_path = new_scratch_path(rows.sparkSession)
    materialised = materialise(rows, scratch_path)
    try:
        yield materialised
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def partitioned_meanwhile(
    rows: DataFrame, partitions: int, key: str
) -> Iterator[DataFrame]:
    """Repartition rows by a key and checkpoint them, so joins on that key do not reshuffle them.

    The checkpoint is deleted when the `with` block exits.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # Materialising keeps keys stable across retries. AQE would hide the output partitioning.
    disable_aqe = {"spark.sql.adaptive.enabled": "false"}
    with stored_meanwhile(rows) as materialised, temporary_settings(spark, disable_aqe):
        partitioned = materialised.repartition(partitions, key).checkpoint()
    checkpoint_path = (
        partitioned._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    try:
        yield partitioned
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, checkpoint_path)
        file_system.delete(hadoop_path, True)
