"""Spark session and test data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from newslens.session import get_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session. Its time zone is deliberately not UTC, since no result may depend on it."""
    session = get_session(
        "newslens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            # The suite runs thousands of tiny jobs, so compilation dominates the run time.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_config(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, setting):
    """Force small inputs through the large-input code paths: salted keys, no broadcasts, many Arrow batches."""
    monkeypatch.setattr("newslens.operators.skew.ROWS_PER_PIECE", 3)
    monkeypatch.setattr("newslens.operators.graphs.MAX_BROADCAST_NODES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
