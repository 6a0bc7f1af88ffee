"""Shared Spark session and dataset fixtures."""

import os

import pytest

from martkit.operators.slices import MIN_ROWS_SETTING
from martkit.session import build_session
from tests.awkward_shop import EdgeCaseShopGenerator, write_tables
from tests.comparing import settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "martkit tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the slicing threshold so that small test groups are split like very large ones."""
    with settings(spark, {MIN_ROWS_SETTING: "2"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseShopGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes a data directory from rows keyed by table name."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def location(tmp_path):
    """Return a temporary path for a job's output."""
    return str(tmp_path / "output")
