import os
import tempfile

import pytest

from reeltag.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="reeltag-test-")
    session = build_session("local[4]", "reeltag-tests", shuffle_partitions=8,
                            **{"spark__checkpoint__dir": ckpt,
                               "spark__ui__showConsoleProgress": "false",
                               "spark__driver__memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="reeltag-out-")
