import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from apportion.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="apportion-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
