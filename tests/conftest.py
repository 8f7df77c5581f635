import os
import tempfile

import pytest
from pyspark.sql import SparkSession


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library from the checkout.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
    scratch = tempfile.mkdtemp(prefix="roadwatch-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="roadwatch-case-")


REPORT_COLUMNS = "time_s long, vid string, spd int, xway string, lane short, dir int, seg int, pos int"


@pytest.fixture()
def reports(spark):
    """Build a report DataFrame from (time_s, vid, spd, xway, lane, dir, seg, pos) tuples."""

    def make(rows):
        return spark.createDataFrame(rows, REPORT_COLUMNS)

    return make
