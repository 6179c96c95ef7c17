import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).resolve().parent.parent), os.environ.get("PYTHONPATH", "")]
)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def docs_frame(spark, rows, with_state=True):
    """A frame of current documents: (path, state, year, quarter, modified_at, content)."""
    import datetime as dt

    out = []
    for i, r in enumerate(rows):
        state, year, quarter, content = r
        out.append((f"x/state/{state}/{year}/{quarter}.json", state, year, quarter, dt.datetime(2024, 1, 1, 0, 0, i), content))
    schema = "path STRING, state STRING, year INT, quarter INT, modified_at TIMESTAMP, content STRING"
    df = spark.createDataFrame(out, schema)
    return df if with_state else df.drop("state")
