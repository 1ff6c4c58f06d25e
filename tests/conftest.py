from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from askalike.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.running import LARGE_TABLE_LIMITS, session_settings
from tests.support.tables import write_dataset

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many query plans on small inputs, so compilation time matters more than execution time.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_TABLE_LIMITS)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, settings):
    if request.param == "as_if_large":
        settings(LARGE_TABLE_LIMITS)


@pytest.fixture(scope="session")
def stored_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of stored tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(stored_tables):
    return str(stored_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(stored_tables):
    return str(stored_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
