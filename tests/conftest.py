"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from orderlake.lake import Lake
from orderlake.session import start_local_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a half-hour UTC offset, to expose reliance on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = start_local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def sample_tables():
    """Realistic tables of about ten thousand events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Small tables with ties, boundary values and odd formats. Orders pass the quality gate."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), seed=1, rows=400, faulty=False
    )


@pytest.fixture(scope="session")
def faulty_tables(tmp_path_factory):
    """Like ``awkward_tables``, with null and invalid values in every column."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("faulty"), seed=2, rows=400, faulty=True
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), seed=3, rows=0, faulty=False
    )
