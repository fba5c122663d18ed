import os

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"
