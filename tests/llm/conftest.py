"""Fixture for querying the text tables with DuckDB."""

import duckdb
import pytest

from plotworth.sources.tables import input_path


@pytest.fixture(scope="session")
def text_sql(data_dir):
    """Return a function that queries the text tables and returns the rows as dicts."""
    connection = duckdb.connect()
    for table in "documents", "labels", "benchmark", "pages", "embeddings":
        connection.read_parquet(input_path(data_dir, table)).create_view(table)

    def run_query(query):
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query
