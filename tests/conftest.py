import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from betaloom.session import build_session
from tests.comparison import get_physical_plan
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Large memory pages and parallel file listing only add overhead on small test data.
            "spark.buffer.pageSize": "1m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL configs for the duration of a test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch, settings) -> dict[str, str]:
    """Capture the physical plan of each Parquet write during a test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    settings("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, which have realistic structure and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables consisting mostly of edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
