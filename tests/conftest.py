import os

import pytest

from mercato.session import create_session


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "mercato-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
