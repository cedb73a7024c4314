import os
from contextlib import contextmanager

import pytest

from grantlake.session import build_session
from grantlake.sources.inline import create_local_dataframe
from tests.odd_extracts import write_extracts


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving time exposes results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Counting shuffled rows needs stage metrics that Spark would evict in a long session.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """``frame(schema, *rows)`` creates a small DataFrame."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def setting(spark):
    """``with setting(name, value)`` temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(name, value):
        original = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original)

    return override_conf


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(setting):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, like large ones."""
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), data_dir, size=60)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), data_dir, size=0)
