"""Fixtures that force small corpora through the code paths used for large ones."""

import pytest

from tallymark.llm import word_shuffle


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that each task has several blocks and buckets must evict their cached words."""
    monkeypatch.setattr(word_shuffle, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(word_shuffle, "MEMORY_BYTES", 1_000)
