"""Fixtures shared by all tests. TEST_DATA_DIR points to the directory of sample tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hourahead.session import get_session
from hourahead.sources.store import Store
from tests.odd_tables import write_edge_case_tables

# Sample datasets to test queries against, in addition to the generated edge-case tables.
SAMPLES = os.environ.get("TEST_SAMPLES", "sf0.001").split(",")

# Tests run thousands of tiny jobs, so tune for startup time rather than throughput.
SMALL_DATA_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms2g -Xmn300m -XX:MetaspaceSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a half-hour UTC offset and DST, to expose time zone dependencies."""
    conf = {"spark.sql.session.timeZone": "America/St_Johns", **SMALL_DATA_CONF}
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["built", *SAMPLES])
def data_dir(request) -> str:
    if request.param == "built":
        return request.getfixturevalue("odd_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def database_url(spark) -> str:
    """Return the URL of a new in-memory Derby database in the driver JVM, with no log file."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
