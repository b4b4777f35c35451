import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Python workers import the package from the source tree.
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    session.sparkContext.environment["PYTHONPATH"] = repo
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="usagecast-ckpt-"))
    # Stored tables of each test run go to a fresh folder.
    session.conf.set("usagecast.store.dir", tempfile.mkdtemp(prefix="usagecast-store-"))
    yield session
