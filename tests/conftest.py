import os
from pathlib import Path

import pytest

from tests import odd_tables
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # The tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tillwise-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: four years of data for a retail chain with about a hundred stores."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dir(odd_dir) -> str:
    """Path to the input tables for the brute-force comparison tests, which are valid for any dataset."""
    return odd_dir
