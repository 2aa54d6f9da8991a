"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from trisketch.plans.joins import BROADCAST_SETTING

pytest.register_assert_rewrite("tests.compare", "tests.open_results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Performance tuning only: the suite runs thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", "-Xmn768m")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Fail any test whose plan requires a cartesian product.
        .config("spark.sql.crossJoin.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with broadcast joins disabled, to simulate very large inputs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "shuffling"])
def either(request):
    """Run a test once with broadcast joins and once with salted shuffle joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
