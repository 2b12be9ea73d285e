"""Shared fixtures for the Spark session, image codec and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_tables
from tests.support.pictures import ImageCodec


def fixture_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries a failed task once, to mimic retries on a cluster."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def pictures(spark, tmp_path_factory):
    return ImageCodec(spark, tmp_path_factory.mktemp("pictures"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, pictures):
    """Create a directory of small tables in which nearly every row is an edge case."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(edge_case_dir, pictures)
    return str(edge_case_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd", "empty"])
def data_dir(request, tmp_path_factory, odd_dir):
    """Return a data directory, parametrized over the standard, edge-case and empty datasets."""
    if request.param == "odd":
        return odd_dir
    if request.param == "empty":
        return odd_tables.write_empty(tmp_path_factory.mktemp("empty"), like=odd_dir)
    return fixture_data_dir(request.param)
