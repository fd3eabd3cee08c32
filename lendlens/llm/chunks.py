"""Text chunking and caching, so expensive work runs once per distinct chunk, not per occurrence.

Words repeat heavily in a corpus. Texts are therefore split, with vectorized operations, at
positions that no token spans, and only a worker's cache misses reach the per-word Python code.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlens.llm import arrays
from lendlens.llm.arrays import DictionaryEncodedParts, byte_lookup_table

MEMO_BYTES = 24 * 2**20

_NOTHING_KNOWN = pa.record_batch(
    [[], []], pa.schema({"chunk": pa.string(), "packed": pa.binary()})
)
# Overhead per cache entry: one offset in each of the two arrays.
_ENTRY_BYTES = 8
_WHITE_SPACE = string.whitespace.encode()
# UTF-8 lead bytes of all non-ASCII Unicode whitespace.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


class Chunker:
    """Splits texts before the last whitespace ahead of a word, and between a letter and `.` or `,`.

    `reserved` holds strings, such as special tokens, that are matched before any other splitting.
    Each stays in one chunk with its leading whitespace.
    """

    def __init__(self, reserved: Iterable[str] = ()):
        reserved = [word.encode() for word in reserved]
        lead_bytes = bytes(word[0] for word in reserved)
        self._blank = byte_lookup_table(_WHITE_SPACE)
        self._stop = byte_lookup_table(b".,")
        self._letter = byte_lookup_table(string.ascii_letters.encode())
        self._opens_word = ~byte_lookup_table(
            _WHITE_SPACE + _WIDE_SPACE_LEADS + lead_bytes
        )
        if len(self.cut(pa.array(reserved, pa.binary())).index) > len(reserved):
            raise ValueError("special tokens that hold several words are not supported")

    def cut(self, texts: pa.Array) -> DictionaryEncodedParts:
        """Split each text into chunks that concatenate back to it. Empty text has no chunks."""
        data, bounds = arrays.raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
        before_word = (
            self._blank[data[candidates]] & self._opens_word[data[candidates + 1]]
        )
        after_word = self._stop[data[candidates]] & self._letter[data[candidates - 1]]
        at_text_end = is_boundary[candidates + 1]
        is_boundary[candidates[before_word & ~at_text_end | after_word]] = True
        split_points = np.flatnonzero(is_boundary)
        chunks = arrays.binary_array(data, split_points).view(pa.large_string())
        return arrays.dictionary_encode_parts(
            chunks, np.searchsorted(split_points, bounds)
        )


class EncodingCache:
    """Caches the result of `encode` for each chunk, as packed values of `dtype`.

    Backed by two Arrow arrays, which use a quarter of the memory of a dict. Above `MEMO_BYTES`,
    the least frequently used quarter is evicted, which affects speed but not results.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], dtype: np.dtype | str
    ):
        self._encode = encode
        self._dtype = np.dtype(dtype)
        self._known = _NOTHING_KNOWN
        self._uses = np.zeros(0, np.float32)

    def expand(self, chunks: DictionaryEncodedParts) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded values of all chunks in text order, and their per-chunk offsets."""
        packed = self._look_up(chunks.distinct.cast(pa.string()))
        data, bounds = arrays.raw_bytes(
            packed.cast(pa.large_binary()).take(chunks.index)
        )
        return data.view(self._dtype), bounds // self._dtype.itemsize

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._known.nbytes > MEMO_BYTES:
            self._make_room()
        cached = self._known
        # Probe the chunks with the cache keys, so the hash table is built on the smaller side.
        match_idx = pc.index_in(cached["chunk"], value_set=chunks)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cached) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        packed = list(self._encode(arrays.to_python_list(new_chunks)))
        self._known = pa.concat_batches(
            [cached, pa.record_batch([new_chunks, packed], cached.schema)]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_idx] += 1
        return self._known["packed"].take(cache_idx)

    def _make_room(self) -> None:
        """Evict the least used entries. Usage counts decay so the cache adapts to a new language."""
        sizes = sum(
            pc.binary_length(column).to_numpy() for column in self._known.columns
        )
        usage_order = np.argsort(-self._uses, kind="stable")
        retained_idx = usage_order[
            np.cumsum(sizes[usage_order] + _ENTRY_BYTES) <= 0.75 * MEMO_BYTES
        ]
        self._known, self._uses = (
            self._known.take(retained_idx),
            0.75 * self._uses[retained_idx],
        )
