import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings, write_tables
from tourmart.operators.sizing import ROWS_PER_TASK_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a non-UTC session time zone so that tests catch time-zone-dependent results.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def sample_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(params=["small", "awkward", "awkward-as-if-large", "empty"])
def any_tables(request):
    """Run a test on sample, edge-case (default and large-input code paths) and empty tables."""
    name, _, large_suffix = request.param.partition("-")
    if large_suffix:
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{name}_tables")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths (salted joins and sliced scans) on small test data."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_TASK_SETTING: 4}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the default and the large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
