import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pitchlake.operators.skew import HOT_KEY_SETTING
from pitchlake.session import build_session
from tests import datasets
from tests.builders import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    return datasets.write_dirty_copy(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return datasets.write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=[10**6, 7], ids=["ordinary_keys", "hot_keys"])
def either_key_size(request, spark) -> Iterator[None]:
    """Run a test twice: once with no hot keys, and once treating every key with more than seven rows as hot."""
    with session_settings(spark, {HOT_KEY_SETTING: request.param}):
        yield
