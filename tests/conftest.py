import os
from contextlib import contextmanager
from functools import cache
from threading import Lock

import pytest

from barograph.indicators.catalog import build_panel, read_sources
from barograph.plans import index, inputs
from barograph.runtime import materialize, session_builder, create_local_dataframe
from tests import awkward

# On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, list(rows), schema)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case tables to a temporary directory and return its path."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def index_of(spark):
    """Return a cached function that computes the overall index once per data directory."""
    return cache(lambda input_dir: materialize(inputs.load_index(spark, input_dir)))


@pytest.fixture(scope="session")
def panel_of(spark):
    """Return a cached, thread-safe function that builds the panel once per data directory."""
    build_cached = cache(
        lambda input_dir: materialize(build_panel(read_sources(spark, input_dir)))
    )
    lock = Lock()

    def get_panel(input_dir):
        with lock:
            return build_cached(input_dir)

    return get_panel
