"""Shared Spark session and test data fixtures."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tillwatch.session import GROUP_ROW_LIMIT, build_session
from tillwatch.store import Store

# Tuned for thousands of short Spark jobs, most of which generate their own classes.
JVM_OPTIONS = (
    "-Xms4g",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=1g",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a non-UTC session that forces small inputs through the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(GROUP_ROW_LIMIT, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over the ``spark`` and ``cramped`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01/ and sf0.1/",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), payment_count=45_000)
