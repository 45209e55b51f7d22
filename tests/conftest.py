"""Shared fixtures: one local Spark session and the folder of test tables.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable; tests that need tables skip without it.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import local_session

    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = local_session(cores=4, shuffle_partitions=8, app="riskloom-tests")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-test-ckpt-"))
    yield session
    session.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
