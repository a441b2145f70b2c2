import os

import pytest

from cadenza.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="cadenza-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")
