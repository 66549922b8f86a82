"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from claimlens.session import build_session, ensure_checkpoint_dir

    session = build_session("local[4]", "claimlens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="claimlens-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="claimlens-test-")
