"""Fault injection for simulating a job failure during a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from flightmart.sources import storage


@contextmanager
def stopped_at_commit(table: str, *, committed: bool = False):
    """Inject and expect a failure just before ``table`` writes its commit marker, or just after if ``committed``."""
    create_marker = storage.create_marker

    def fake_create_marker(spark, path):
        should_fail = f"/{table}/" in path
        if committed or not should_fail:
            create_marker(spark, path)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(storage, "create_marker", fake_create_marker), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
