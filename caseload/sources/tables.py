"""Read and write the Parquet tables of a data directory, enforcing their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from caseload.schema import TABLE_TYPES, enforce_schema
from caseload.sources.folders import resolve_hadoop_path


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<name>.parquet`, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its schema.

    The stored schema is read and compared, because passing the declared one to the reader would
    silently fill a missing column with nulls.
    """
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_TYPES[name], name
    )


def create_table(data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a new table and read it back. The table must not already exist."""
    enforce_schema(rows, TABLE_TYPES[name], name).write.parquet(
        table_path(data_dir, name)
    )
    return read_table(rows.sparkSession, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isFile():
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        path = table_path(data_dir, "{" + name + "}")
    return enforce_schema(reader.parquet(path), TABLE_TYPES[name], name)
