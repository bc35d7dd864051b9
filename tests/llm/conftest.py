import pytest

from tillworks.llm.shards import SHARD_BYTES_CONF


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def small_shards(settings):
    """Lower the shard size so that even a small corpus is split into many shards."""
    with settings({SHARD_BYTES_CONF: 1000}):
        yield
