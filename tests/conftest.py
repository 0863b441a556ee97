import os
import tempfile

import pytest

from shoplake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("shoplake-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
