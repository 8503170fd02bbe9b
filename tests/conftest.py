import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tickerlake.session import local_session
    session = local_session(cores=4, shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of the smallest scale's tables."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables():
    """Small tables with nulls, copies and repeated keys."""
    return f"{data_root()}/odd"
