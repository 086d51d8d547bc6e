import os
import tempfile

import pytest

from shiftledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="shiftledger-tests",
        shuffle_partitions=4,
        conf={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
