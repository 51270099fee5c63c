import datetime as dt
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from pyspark.sql import SparkSession

from starload.schema import FEED_SCHEMA, REQUIRED_COLUMNS
from starload.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starload-tests-")
    session = (configure(SparkSession.builder.master("local[4]"), 4)
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "ckpt"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="starload-run-")


def feed_frame(spark, records, file_name="feed.csv", arrived=dt.datetime(2026, 1, 10, 8, 0, 0)):
    """A feed DataFrame from tuples of the ten business fields, numbered from row 2."""
    rows = [(file_name, i + 2, arrived, *r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


__all__ = ["feed_frame", "REQUIRED_COLUMNS"]
