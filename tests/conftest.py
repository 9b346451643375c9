import os
import tempfile

import pytest

from siterank.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("siterank-tests", master="local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("siterank.warehouse.dir", tempfile.mkdtemp(prefix="siterank-test-"))
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="siterank-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"
