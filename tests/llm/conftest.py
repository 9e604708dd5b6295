from __future__ import annotations

import pytest

from pollweave.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Runs a test as on small tables, and as on tables whose lookups are too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
