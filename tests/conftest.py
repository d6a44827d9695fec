import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the test tables at ``scale``, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from ripplet.session import local_session

    session = local_session("ripplet-tests", cores="4", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
