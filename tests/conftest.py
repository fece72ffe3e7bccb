"""Shared fixtures for the local SparkSession and test data directories."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.tables import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("caseload-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset with a few thousand cases."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def study_dir() -> str:
    """Return the path to a dataset with enough deaths to train and evaluate a model."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset with nulls, duplicates, ties and inconsistent spellings."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table except `model_nodes` is empty."""
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), model_nodes=awkward.model_nodes()
    )


@pytest.fixture
def stop_at():
    """Provide a context manager that interrupts a job when it calls the given module function."""

    @contextmanager
    def interrupt_on_call(module, function_name: str) -> Iterator[None]:
        with (
            mock.patch.object(module, function_name, side_effect=InterruptedError),
            pytest.raises(InterruptedError),
        ):
            yield

    return interrupt_on_call
