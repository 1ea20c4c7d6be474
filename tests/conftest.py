import os

import pytest

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("riskloom-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    odd_dir = os.path.join(data_root, "odd")
    return odd_dir if os.path.isdir(odd_dir) else os.path.join(data_root, "sf0.001")
