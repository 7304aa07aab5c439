"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from catchgrid.session import build_session  # noqa: E402


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[8]", shuffle_partitions=8, app_name="catchgrid-tests")


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return str(data_dir() / "odd")
