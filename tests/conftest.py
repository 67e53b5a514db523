import os
import tempfile

import pytest

from pricewatch.session import get_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="pricewatch-test-")
    session = get_session(
        "pricewatch-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
