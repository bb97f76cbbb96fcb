"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from tests.odd_data import write_edge_case_tables
from valuewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a non-UTC session time zone: results must not depend on it.
    settings = {
        "spark.master": f"local[{os.environ.get('TEST_CORES', '*')}]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("valuewatch tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def data(spark, tmp_path):
    """Return an empty data directory."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    return data_dir


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture
def stop_once(monkeypatch):
    """Return a context manager that simulates a crash by making a function fail after `calls` successful calls."""

    @contextmanager
    def inject_failure(owner, name, calls=0):
        original = getattr(owner, name)
        call_counter = count()

        def failing_wrapper(*args, **kwargs):
            if next(call_counter) >= calls:
                raise RuntimeError("simulated stop")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(owner, name, failing_wrapper)
            yield

    return inject_failure
