"""Shared fixtures: a session-scoped SparkSession, the sample datasets, and a factory for small test warehouses."""

import itertools
import os
from pathlib import Path

import pytest

from stockcast import build_session
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that contains one sample warehouse per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_books(tmp_path):
    """Return a factory that writes the given rows to a new warehouse and returns its directory."""
    counter = itertools.count()
    return lambda **tables: write_warehouse(
        tmp_path / f"books{next(counter)}", **tables
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
