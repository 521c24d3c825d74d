import pytest

from clickweir.llm import census


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Lower the size limits so that even a small corpus spans many blocks and tally partitions."""
    monkeypatch.setattr(census, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(census, "TALLY_ENTRIES", 2_000)
