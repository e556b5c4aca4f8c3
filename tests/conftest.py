import os
import tempfile

import pytest
from reference_check import data_root

from kpiforge.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="kpiforge-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        app_name="kpiforge-tests",
        master="local[8]",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
