import os
import tempfile

import pytest

from shopseg.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shopseg-test-ckpt-")
    session = build_session("local[4]", "shopseg-tests", 4, {"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()
