import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditloom.operators import joins
from tests.awkward_tables import write_edge_case_tables

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large, fractional-hour UTC offset to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        # The optimising JIT and call-site capture are not worth the overhead for many tiny jobs.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both broadcast and salted lookup joins."""
    if request.param == "salted":
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def awkward_dir(spark, tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"), tiny_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(
        spark, tmp_path_factory.mktemp("empty"), tiny_dir, empty=True
    )
