"""Fault injection that simulates a crash between writing a table and committing it."""

from contextlib import contextmanager
from unittest.mock import patch

from barrelmart.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_before_commit(table, after=0):
    """Allow ``after`` commits to ``table``, then raise :class:`SimulatedCrash` on the next one."""
    original_commit = Warehouse.commit
    allowed_commits = iter(range(after))

    def commit_or_crash(warehouse, version, **metadata):
        if version.table == table and next(allowed_commits, None) is None:
            raise SimulatedCrash(table)
        original_commit(warehouse, version, **metadata)

    with patch.object(Warehouse, "commit", commit_or_crash):
        yield
