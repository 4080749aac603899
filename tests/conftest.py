"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from newsreel.session import build_session, set_work_dir_if_unset
    session = build_session(master="local[8]", conf={"spark.sql.shuffle.partitions": "8",
                                                     "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    set_work_dir_if_unset(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
