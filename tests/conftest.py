import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tierflow.session import DEFAULT_CONF


def data_dir(sf: str) -> str:
    """Folder of landed tables for one scale (``sf0.001``, ``sf0.01``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tierflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their session: give it a checkpoint folder only when the
    # environment has not configured one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tierflow-ck-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="tierflow-test-")
