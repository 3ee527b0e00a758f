import os

import pytest

from adfunnel.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", shuffle_partitions=8, app_name="adfunnel-tests",
                            extra={"spark.checkpoint.dir": root})
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
