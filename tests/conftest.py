"""Shared fixtures for the Spark session, input tables and expected results."""

import os
from collections import Counter

import duckdb
import pytest

from plotworth.plans.sql import prepend_dependencies
from plotworth.session import build_session
from plotworth.sources.tables import SCHEMAS, input_path
from plotworth.staging import checkpointed
from tests.support.atlas import SpatialOracle
from tests.support.jts import Jts
from tests.support.plans import get_shuffle_metrics


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the input directory for end-to-end tests. TEST_TABLES selects the subdirectory of TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def sql(data_dir):
    """Run a DuckDB query over the input tables and the library's SQL statements, returning rows as dicts."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in (*SCHEMAS, "sale_file_lines", "documents", "pages"):
        connection.read_parquet(input_path(data_dir, table)).create_view(table)

    def run_query(query):
        result = connection.sql(prepend_dependencies(query))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session")
def atlas(sql, jts):
    return SpatialOracle(sql, jts)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled_by(spark, configure, monkeypatch):
    """Run a job with auto-broadcast disabled and return its shuffled `rows` and `bytes`, including checkpoints."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def measure_shuffle(job):
        captured_dfs = []
        with monkeypatch.context() as patch:
            patch.setattr(
                dataframe_cls,
                "checkpoint",
                lambda df: captured_dfs.append(df) or original_checkpoint(df),
            )
            checkpointed(job())
        return sum(
            (
                get_shuffle_metrics(df._jdf.queryExecution().executedPlan())
                for df in captured_dfs
            ),
            Counter(),
        )

    return measure_shuffle
