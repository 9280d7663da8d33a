"""Shared fixtures for the Spark session, pre-built archives, and small synthetic archives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from clippulse import Warehouse
from clippulse.support.literals import create_literal_df
from tests.awkward_archive import write_edge_case_archive, write_empty_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_archive_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _get_test_archive_path("sf0.001")


@pytest.fixture(scope="session")
def archive() -> str:
    return _get_test_archive_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["archive", "awkward_archive"])
def data_dir(request) -> str:
    """Run a test against both the realistic archive and the edge-case archive."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_literal_df(spark, list(rows), schema)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
