"""Shared fixtures: one local Spark session and a fresh folder."""

from __future__ import annotations

import tempfile

import pytest

from support import small_session


@pytest.fixture(scope="session")
def spark():
    session = small_session()
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="itemsift-case-")
