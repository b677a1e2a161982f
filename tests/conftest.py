"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and optionally ``odd``); it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sluice.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="sluice-tests-")
    session = build_session("local[4]", "sluice-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path
