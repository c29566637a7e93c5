from __future__ import annotations

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerline-tests", shuffle_partitions=4)
    yield session
    session.stop()
