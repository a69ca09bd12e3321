import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tillstream.session import build_session
    session = build_session("local[4]", app_name="tillstream-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster checkpoint folder, so they set their own.
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
