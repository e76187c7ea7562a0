"""Fault injection to simulate a cluster failure partway through a job."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from lotledger.sources.tables import Table


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stoppable() -> Iterator[Counter]:
    """Yield a write countdown per warehouse path. The write that reaches zero completes, then raises ``Stopped``."""
    remaining_writes = Counter()
    original_write = Table._write

    def write_then_fail(table: Table, *args):
        result = original_write(table, *args)
        warehouse = table.folder.rpartition("/")[0]
        remaining_writes[warehouse] -= 1
        if remaining_writes[warehouse] == 0:
            raise Stopped
        return result

    with patch.object(Table, "_write", write_then_fail):
        yield remaining_writes
