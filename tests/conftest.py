import os
import tempfile

import pytest

from shelfscope.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfscope-test-")
    session = build_session(
        "local[8]",
        shuffle_partitions=8,
        app_name="shelfscope-tests",
        extra_conf={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "shelfscope.workspace.dir": f"{scratch}/workspace",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfscope-scratch-")
