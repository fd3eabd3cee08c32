import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from lendlens import Warehouse, build_session
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(spark, tmp_path_factory) -> Callable[..., Warehouse]:
    """Return a Warehouse factory that takes rows keyed by table name; omitted tables are empty."""
    return lambda **rows_by_table: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )


@pytest.fixture
def query_on(spark, warehouse_of) -> Callable[..., DataFrame]:
    """Return a function that runs a predefined query on rows keyed by table name; omitted tables are empty."""
    return lambda query, **rows_by_table: query(
        spark, warehouse_of(**rows_by_table).root.location
    )
