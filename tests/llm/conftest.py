"""Fixtures for the corpus operators."""

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def corpus(request, samples) -> str:
    """Return a corpus directory, parametrized over a regular sample and one with nulls and duplicates."""
    if not (samples / request.param).exists():
        pytest.skip(f"there is no sample named {request.param}")
    return str(samples / request.param)


@pytest.fixture(scope="session")
def stored():
    """Return a function that reads a Parquet table from a directory as a list of rows."""
    return lambda data_dir, table: pq.read_table(
        f"{data_dir}/{table}.parquet"
    ).to_pylist()


@pytest.fixture
def run_sql(corpus):
    """Yield a function that runs DuckDB SQL against the corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        yield lambda statement: connection.sql(statement).to_arrow_table()
