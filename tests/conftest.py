"""Shared fixtures for the library tests."""

from __future__ import annotations

import pytest

from support import make_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = make_session(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
