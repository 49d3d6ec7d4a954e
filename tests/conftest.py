import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from rollstat.session import build_session
    session = build_session("rollstat-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-test-")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
