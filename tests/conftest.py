"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from vitalgrid.session import build_session, ensure_checkpoint_dir

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[8]", conf={"spark.sql.shuffle.partitions": "8",
                                               "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Each test session builds its own stored tables.
    s.conf.set("spark.vitalgrid.namespace", f"test-{uuid.uuid4().hex[:8]}")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        path = os.path.join(DATA_DIR, "sf0.01")
    return path


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
