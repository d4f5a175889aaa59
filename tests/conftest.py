import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from kinsight.session import build_session

    session = build_session("local[4]", 8, app_name="kinsight-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def rows(df):
    """Rows as sorted tuples, for order-free comparison."""
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def _plain(v):
    if isinstance(v, list):
        return tuple(v)
    return v
