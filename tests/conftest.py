import os
import tempfile

import pytest

from gustline.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gustline-tests-")
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "ckpt"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
