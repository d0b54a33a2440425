import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from sentimill.session import build_session

    folder = tempfile.mkdtemp(prefix="sentimill-test-ckpt-")
    session = build_session("sentimill-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small():
    from tests.helpers import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from tests.helpers import data_root
    return os.path.join(data_root(), "odd")
