import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .appName("keyfeed-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="keyfeed-warehouse-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyfeed-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")
