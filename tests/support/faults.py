"""Fault injection for simulating job failures at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from rateboard.sources.store import Transaction


@contextmanager
def stopped_at_commit(*, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure once a job's files are written, just before or after commit."""
    original_commit = Transaction.commit

    def failing_commit(transaction: Transaction) -> None:
        if committed:
            original_commit(transaction)
        raise OSError("stopped by the test")

    with patch.object(Transaction, "commit", failing_commit), pytest.raises(
        Exception, match="by the test"
    ):
        yield
