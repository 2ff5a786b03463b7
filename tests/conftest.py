"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortstats.operators.skew import BROADCAST_THRESHOLD_KEY
from tests.awkward_tables import write_edge_case_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session with a broadcast threshold of zero to force salted joins."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "0")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request) -> SparkSession:
    """Run a test once with broadcast joins and once with salted joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)
