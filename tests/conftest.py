import os
import tempfile

import pytest

from pagetables.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        app="pagetables-tests", cores="4", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="run-")
    )
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
