"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlens.plans.inputs import early_features
from cohortlens.sources.storage import materialize
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "10g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


def _get_table_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_table_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_table_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_table_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """Return a directory containing the tiny tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(Path(tiny_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def small_features(spark, small_dir):
    return materialize(early_features(spark, small_dir))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
