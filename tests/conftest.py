import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from recspark.session import build_session

    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(scratch / "checkpoint"), "recspark.lake.dir": str(scratch / "lake")},
    )
    yield session
    session.stop()
