import os
import tempfile
import time

import pytest

from cartlake.session import build_session


# Collected timestamps are converted with the process time zone; pin it to UTC
# like the session's.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, "cartlake-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")
