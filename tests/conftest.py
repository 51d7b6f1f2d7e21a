"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_market import write_edge_case_dataset, write_tables
from tiermart.session import session_builder
from tiermart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tiermart-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(small_dir, odd_dir, empty_dir) -> list[str]:
    """Return the directories of the sample, edge-case and empty datasets."""
    return [small_dir, odd_dir, empty_dir]


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over each directory in `data_dirs`."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
