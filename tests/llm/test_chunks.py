from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendlens.llm import arrays, chunks
from lendlens.llm.chunks import Chunker, EncodingCache
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


class CountingChunkCache:
    """A cache that encodes each chunk as its UTF-8 bytes and counts cache misses per chunk."""

    def __init__(self):
        self.encoded = Counter()
        self._memo = EncodingCache(self._encode, "u1")

    def spell(self, texts: list[str]) -> list[str]:
        chunked_texts = Chunker().cut(pa.array(texts, pa.string()))
        data, offsets = self._memo.expand(chunked_texts)
        return (
            arrays.binary_array(data, offsets[chunked_texts.bounds])
            .cast(pa.large_string())
            .to_pylist()
        )

    def _encode(self, uncached_chunks: list[str]) -> list[bytes]:
        self.encoded.update(uncached_chunks)
        return [chunk.encode() for chunk in uncached_chunks]


@pytest.fixture
def speller(monkeypatch) -> CountingChunkCache:
    """Return a counting cache with capacity for about 100 short chunks."""
    monkeypatch.setattr(chunks, "MEMO_BYTES", 2400)
    return CountingChunkCache()


def make_numbered_words(prefix: str, numbers: np.ndarray) -> str:
    return "".join(f" {prefix}{n}" for n in numbers)


def test_cache_eviction_does_not_change_results(speller):
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    for texts in (
        [],
        edge_cases,
        [],
        *([generate_text(seed % 7, 80), generate_text(seed, 9)] for seed in range(30)),
        edge_cases,
    ):
        assert speller.spell(texts) == texts


def test_cache_retains_frequent_chunks_and_evicts_rare_chunks(speller):
    for rare_suffixes in np.arange(2000).reshape(100, -1):
        speller.spell(
            [
                make_numbered_words("rare", rare_suffixes),
                make_numbered_words("the", np.arange(30)),
            ]
        )
    assert set(speller.encoded.values()) == {1}
    speller.spell([" rare0"])
    assert speller.encoded[" rare0"] == 2


def test_cache_evicts_stale_chunks_when_frequencies_shift(speller):
    for prefix in ("the", "der"):
        for _ in range(40):
            speller.encoded.clear()
            speller.spell([make_numbered_words(prefix, np.arange(85))])
        assert not speller.encoded


def test_chunk_exceeding_capacity_is_not_cached(speller):
    for _ in range(3):
        assert speller.spell(["x" * 5000]) == ["x" * 5000]
    assert speller.encoded["x" * 5000] == 3
