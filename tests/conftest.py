import os
import tempfile

import pytest

from tripmart.session import ensure_checkpoint_root, local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="4", shuffle_partitions=8, app="tripmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(session, tempfile.mkdtemp(prefix="tripmart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")
