import os
from pathlib import Path

import pytest

from parcelworth.session import build_session
from tests.support.running import CLUSTER_LIKE_CONF
from tests.support.tables import Tables, write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    for key, value in CLUSTER_LIKE_CONF.items():
        configure(key, value)


def load_test_tables(scale: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small() -> Tables:
    return load_test_tables("sf0.001")


@pytest.fixture(scope="session")
def medium() -> Tables:
    return load_test_tables("sf0.01")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> Tables:
    return write_edge_case_tables(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> Tables:
    return write_empty_tables(small, tmp_path_factory.mktemp("empty"))
