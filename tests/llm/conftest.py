"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from shelfmark.operators import skew


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Force large-table query plans on small tables: salted shuffle joins instead of broadcasts."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 5)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
