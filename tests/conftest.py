import logging
import os
import threading
from pathlib import Path

import pytest

from salesmart.session import build_session
from salesmart.sources import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import ALL_TABLES, CLUSTER_LIKE_SETTINGS, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "30",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("salesmart-tests", "local[*,2]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def default_log_level():
    """Reset the log level set by the CLI."""
    logging.getLogger("salesmart").setLevel(logging.NOTSET)


@pytest.fixture
def cluster_like(spark):
    """Disable broadcast joins and partition coalescing to get the query plans used on large data."""
    with configured(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle output, with backoff so jobs can finish."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_output_periodically() -> None:
        interval_seconds = 0.2
        while not stop_event.wait(interval_seconds):
            tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))
            interval_seconds *= 1.3

    fault_injector = threading.Thread(target=drop_shuffle_output_periodically)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7), files=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in ALL_TABLES}
    )


@pytest.fixture
def target(spark, tmp_path) -> Folder:
    """Return an empty job output folder backed by the test's ``tmp_path``."""
    return Folder(spark, str(tmp_path))


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes row dicts, keyed by table name, to a new folder.

    Tables that are not specified are written empty.
    """

    def write_source(**rows_by_table) -> Path:
        tables = {table: rows_by_table.pop(table.name, []) for table in ALL_TABLES}
        assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
        return write_tables(tmp_path_factory.mktemp("source"), tables)

    return write_source
