import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.building import write_tables
from waitmart.operators import joins
from waitmart.session import start_session
from waitmart.sources import warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "waitmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Dataset with populated dimensions and empty fact and landing tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configured, monkeypatch):
    """Disable size-based broadcast joins so small tables exercise the large-table code paths."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(warehouse, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
