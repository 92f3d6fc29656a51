import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from flipline.session import build_session
    session = build_session("local[*]", "flipline-tests", shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="flipline-tests-")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.flipline.stateDir", os.path.join(scratch, "state"))
    yield session
    session.stop()
