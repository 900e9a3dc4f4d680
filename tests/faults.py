"""Fault injection for simulating a job crash at commit time."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfmark.sources.published import PublishedTable


@contextmanager
def crash_on_commit(table: str, *, afterwards: bool = False) -> Iterator[None]:
    """Inject a crash just before or after ``table`` is committed, and assert that the job fails."""
    original_commit = PublishedTable.commit

    def commit_with_crash(
        self: PublishedTable, parts: Sequence[str], **metadata
    ) -> None:
        should_crash = self.location.endswith(f"/{table}")
        if afterwards or not should_crash:
            original_commit(self, parts, **metadata)
        if should_crash:
            raise RuntimeError("made-up crash")

    with patch.object(PublishedTable, "commit", commit_with_crash):
        with pytest.raises(Exception, match="made-up crash"):
            yield
