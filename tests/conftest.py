"""Shared fixtures: the Spark session, test data directories and query plan checks."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_tables import LOW_SKEW_THRESHOLDS, write_edge_case_tables
from tests.plans import assert_scalable
from venuepulse.runtime.session import default_conf, open_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # On small tables, full JIT optimisation costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with open_session("tests", conf) as session:
        yield session


def sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def eager_splitting(spark):
    with default_conf(spark, LOW_SKEW_THRESHOLDS):
        yield


@pytest.fixture(scope="module")
def checked_writes():
    """Check the query plan of every Parquet write, since materialized steps do not appear in the final plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
