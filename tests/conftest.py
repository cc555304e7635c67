"""Shared fixtures. Sample tables are read from the directory set in ``TEST_DATA_DIR``."""

import os

import pytest

from kerbflow.session import build_session
from tests import awkward_rows, skewed_rows
from tests.builders import write_tables
from tests.comparison import connect


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "kerbflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name: str) -> str:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables", returncode=4
        )
    return f"{root_dir}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def data_dir(small_dir, tmp_path_factory):
    """Write the small sample tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), base=small_dir, **awkward_rows.TABLES
    )


@pytest.fixture(scope="session")
def skewed_dir(small_dir, tmp_path_factory):
    """Write the small sample tables, heavily skewed towards a single sensor or street."""
    rows = skewed_rows.tables(small_dir)
    return write_tables(tmp_path_factory.mktemp("skewed"), base=small_dir, **rows)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """Write input tables that are all empty except for ``model_weights``."""
    weights = connect(small_dir).sql("FROM model_weights").fetchall()
    return write_tables(tmp_path_factory.mktemp("empty"), model_weights=weights)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query on ``data_dir`` and fetches its rows."""
    connection = connect(data_dir)
    return lambda query: connection.sql(query).fetchall()
