"""Fault injection for simulating a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tieout.sources.store import Store


@contextmanager
def stopped_after_writing(table: str, times: int = 1) -> Iterator[None]:
    """Inject a failure right after write number `times` to `table`, and assert that the enclosed job raises it."""
    original_save, written_tables = Store._save, []

    def save_then_fail(store, name, *args):
        original_save(store, name, *args)
        written_tables.append(name)
        if name == table and written_tables.count(table) == times:
            raise RuntimeError("stopped on purpose")

    with patch.object(Store, "_save", save_then_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
