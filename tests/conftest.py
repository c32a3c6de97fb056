import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from isobar.session import RECOMMENDED_CONF


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("isobar-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="isobar-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
