import os

import pytest

from logaudit.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="logaudit-tests", shuffle_partitions=4)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
