"""Shared pytest fixtures for Spark sessions and test data directories."""

import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyfence.storage import sizes
from tallyfence.storage.settings import session_settings
from tests import awkward_tables
from tests.support import to_arrow

TASK_ATTEMPTS = 2
QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master(f"local[*, {TASK_ATTEMPTS}]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config(
            "spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "checkpoints")
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a separate Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(to_arrow(rows, schema), schema)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    """Treat all lookup tables and aggregates as too large to broadcast."""
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins enabled and once with them disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcast")


@pytest.fixture
def log(caplog):
    """Capture the library's log records at INFO level and above."""
    caplog.set_level(logging.INFO, "tallyfence")
    return caplog
