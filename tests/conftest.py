import os

import pytest

from tripcube.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, shuffle_partitions=4, app_name="tripcube-tests")


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
