"""Shared fixtures: one local session for the whole run and the test-data folders."""

from __future__ import annotations

import os

import pytest

from fluxcast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="fluxcast-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    # The small copy of the tables with nulls and repeats sits beside the scale folders.
    return os.path.join(os.path.dirname(os.path.normpath(root)), "odd") \
        if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
