import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session

    ckpt = tempfile.mkdtemp(prefix="tidewater-test-")
    session = build_session(
        "local[4]", 4,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g",
               "spark.sql.warehouse.dir": os.path.join(ckpt, "warehouse")},
    )
    session.sparkContext.setCheckpointDir(os.path.join(ckpt, "rdd"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if request.param == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path
