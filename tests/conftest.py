import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fiscalink.session import apply_job_defaults


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fiscalink-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", folder)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(folder)
    apply_job_defaults(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
