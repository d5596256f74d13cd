"""Fixtures that exercise large-corpus code paths with a small corpus."""

import pytest


@pytest.fixture
def easily_hot(as_if_large, monkeypatch):
    """Lower the hot-bucket threshold so tests cover both hot and regular buckets."""
    monkeypatch.setattr("skyledger.llm.buckets._HOT_POSTINGS", 8)
