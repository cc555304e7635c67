"""Fixtures for the corpus operators."""

from pathlib import Path

import pytest

from kerbflow.workspace import stage
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_documents(spark):
    return stage(documents(spark, EDGE_CASE_ROWS).coalesce(3))


@pytest.fixture(scope="session")
def no_documents(spark):
    return stage(documents(spark, []).coalesce(1))


@pytest.fixture(scope="session")
def large_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.1"))
