"""Shared fixtures for the Spark session and the input table directories."""

import os
import tempfile
from pathlib import Path

import pytest

from tabwright.session import build_session
from tests import table_variants


@pytest.fixture(scope="session")
def scratch():
    """Temporary directory for this test session."""
    return Path(tempfile.mkdtemp(prefix="run-"))


@pytest.fixture
def folder(scratch):
    """Empty temporary directory for a single test."""
    return Path(tempfile.mkdtemp(dir=scratch))


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Path to the smallest representative dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def typical():
    """Path to a representative dataset ten times the size of ``small``."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def hostile(small, scratch):
    """Path to a copy of ``small`` with extreme values, edge-case strings and hot keys added."""
    return table_variants.write_edge_case_tables(small, scratch / "hostile")


@pytest.fixture(scope="session")
def empty(small, scratch):
    """Path to a dataset in which every table is empty."""
    return table_variants.write_modified_tables(
        small, scratch / "empty", dict.fromkeys(table_variants.TABLES, lambda rows: [])
    )
