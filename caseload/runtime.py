"""Spark session utilities for concurrency, caching, configuration and partitioning."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseload.schema import to_ddl

_MAX_SCAN_PARTITIONS = 1 << 24


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and scheduler pool. After a failure, pending
    actions are cancelled and the error is raised once the running ones have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        return list(
            pool.map(
                lambda action: action(),
                [inherit_properties(action) for action in actions],
            )
        )


def broadcast_functions(spark: SparkSession, *functions: Callable) -> list[Callable]:
    """Broadcast functions used by tasks across many jobs and return lightweight proxies.

    Each worker deserialises the functions once. Without the broadcast, every job would pickle
    them again, along with their dependencies.
    """
    broadcast = spark.sparkContext.broadcast({"code": cloudpickle.dumps(functions)})

    def call_function(index: int, *args: Any) -> Any:
        worker_cache = broadcast.value
        if "functions" not in worker_cache:
            worker_cache["functions"] = pickle.loads(worker_cache["code"])
        return worker_cache["functions"][index](*args)

    return [partial(call_function, index) for index in range(len(functions))]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, without starting Python workers."""
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Prevent whole-stage codegen from fusing the operators before and after this point.

    A wide filter and a wide projection fuse into one method of over 8,000 bytes, which the JVM
    interprets instead of JIT-compiling, at a quarter of the speed. Coalescing to more partitions
    than the DataFrame has moves no data, but adds an operator that Spark does not fuse across.
    """
    return df.coalesce(_MAX_SCAN_PARTITIONS)


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores; return larger scans unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, partition_key)
    )
