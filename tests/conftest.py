import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rotorlog-test-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]").appName("rotorlog-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from rotorlog.plans.warehouse import work_dir
    return tempfile.mkdtemp(prefix="case-", dir=work_dir(spark).removeprefix("file:"))
