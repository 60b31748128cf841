import tempfile

import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    s = build_session(master="local[4]", shuffle_partitions=8, extra=extra)
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tidepool-test-")
