import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from orderlens.session import build_session

    conf = {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g"}
    session = build_session("local[4]", "orderlens-tests", conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="orderlens-test-")
