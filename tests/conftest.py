import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quadmart import build_session
from quadmart.runtime.folders import Folder
from quadmart.runtime.session import get_shuffle_partitions
from tests.support import write_source_tables
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def wary_spark(spark):
    """Return a session with auto broadcast joins disabled and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def untidy_data(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def market_of(tmp_path):
    """Return a factory that writes a folder of source tables from lists of rows."""
    counter = count()
    return lambda **tables: write_source_tables(
        tmp_path / f"source-{next(counter)}", **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails the job just before a given commit.

    With ``completed``, the failure is injected just after the commit instead.
    """

    @contextmanager
    def inject_failure(commit_number: int, completed: bool = False):
        original_create = Folder.create_text

        def create_or_fail(folder, name, text):
            should_fail = int(Path(name).stem) >= commit_number
            if completed or not should_fail:
                original_create(folder, name, text)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_or_fail)
            yield

    return inject_failure


@pytest.fixture
def task_sizes(spark, monkeypatch) -> list[tuple[int, str]]:
    """Record each write's shuffle partitions and ``maxPartitionBytes``, with a 16 KB task size."""
    original_write = DataFrameWriter.parquet
    recorded = []

    def record_and_write(writer, path):
        recorded.append(
            (
                get_shuffle_partitions(spark),
                spark.conf.get("spark.sql.files.maxPartitionBytes"),
            )
        )
        original_write(writer, path)

    monkeypatch.setattr("quadmart.operators.frames._BYTES_PER_TASK", 16_000)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded
