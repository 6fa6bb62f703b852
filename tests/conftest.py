import os

import pytest
from pyspark.sql import DataFrameWriter

from docferry.runtime import ship_package
from docferry.session import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession that retries failed tasks once and deliberately uses a non-UTC time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("OFF")
    ship_package(session, "tests")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def checked_writes():
    """Assert that every DataFrame written to Parquet during a test has a scalable query plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic sample tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, ties, cycles and unusual names."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
