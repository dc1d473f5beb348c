from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from burdenmart import Store, build_session
from burdenmart.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from tests.builders import write_tables
from tests.dirty_data import make_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a realistic dataset with about 27,000 admissions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with many invalid values, duplicates and one hot key."""
    return write_tables(tmp_path_factory.mktemp("dirty"), **make_dirty_tables())


@pytest.fixture(scope="session", params=["sample_dir", "dirty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data_dir_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that creates a data directory from tables passed as name=rows."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def store(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Store:
    return Store(spark, str(tmp_path_factory.mktemp("store")))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting: Callable[[str, str], None]) -> None:
    """Disable broadcast joins and partition coalescing to exercise large-table code paths."""
    setting(BROADCAST_LIMIT_CONFIG_KEY, "-1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
