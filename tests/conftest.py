import os
import tempfile

import pytest

from cartwright.config import drop_tables
from cartwright.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=8, shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": f"{scratch}/checkpoint"})
    yield s
    drop_tables(s)
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
