"""Shared fixtures for the corpus operator tests."""

import pytest

from larder.llm.tasks import SHARD_BYTES_CONF


@pytest.fixture
def tiny_shards(set_conf) -> None:
    """Lower the shard size so that small corpora span many shards, ranges and blocks."""
    set_conf(SHARD_BYTES_CONF, 1500)
