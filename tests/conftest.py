"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from citylens.session import CHECKPOINT_SETTING, build_session
from citylens.sources.warehouse import Warehouse
from tests.odd_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the path to realistic weather data for about 100 cities."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "odd_data"])
def any_data(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates executor loss by dropping all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, False)

    return simulate_executor_loss
