import os

import pytest

from lapflow.runtime import build_session
from tests.building import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny plans, for which the JVM's optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    overridden_keys = []

    def override_settings(settings):
        for name, value in settings.items():
            overridden_keys.append(name)
            spark.conf.set(name, value)

    yield override_settings
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def fixed_plans(configure, no_broadcast):
    """Disable AQE and auto-broadcast to expose the large-table plan, with its reused exchanges, without running it."""
    configure({"spark.sql.adaptive.enabled": False})
