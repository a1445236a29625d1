"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "ledgerlens-tests", shuffle_partitions=8,
                            extra={"ledgerlens.tables.dir": f"{scratch}/tables",
                                   "spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_root(request) -> str:
    """A small table folder: the smallest scale, and the copy with NULLs, repeats and repeated keys."""
    root = f"{data_dir()}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} table folder")
    return root
