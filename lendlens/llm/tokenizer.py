"""Token ids and character offsets from the `tokenizers` library, cached per distinct chunk."""

from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from lendlens.llm.arrays import lengths_to_offsets
from lendlens.llm.chunks import Chunker, EncodingCache

_SPAN_DTYPE = np.dtype([("start", "i4"), ("end", "i4")])
_PROBE_TEXT = "It's one of the 1,250 words.\n\n  Then, U.S. cafés (e.g. in New York)...\tend.\nA b "


class ChunkedTokenizer:
    """A file-based tokenizer that encodes by chunk, without truncation, padding or templates.

    Tokens must not cross word boundaries. The file is rejected if encoding a probe text in chunks
    gives different ids than encoding it whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._chunker = Chunker(token.content for token in added_tokens)
        self._ids, self._spans = EncodingCache(self._chunk_ids, "u4"), EncodingCache(
            self._chunk_spans, _SPAN_DTYPE
        )
        if (
            self.ids(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._encode(_PROBE_TEXT).ids
        ):
            raise ValueError(f"the tokens of {path} depend on neighbouring words")

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        chunks = self._chunker.cut(texts)
        ids, offsets = self._ids.expand(chunks)
        return ids, offsets[chunks.bounds]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts."""
        chunks = self._chunker.cut(texts)
        spans, offsets = self._spans.expand(chunks)
        lengths = pc.utf8_length(chunks.distinct).to_numpy()[chunks.index]
        chunk_starts = np.repeat(lengths_to_offsets(lengths)[:-1], np.diff(offsets))
        return chunk_starts + spans["start"], chunk_starts + spans["end"]

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        return [array("I", self._encode(chunk).ids).tobytes() for chunk in chunks]

    def _chunk_spans(self, chunks: list[str]) -> list[bytes]:
        return [
            array("i", chain(*self._encode(chunk).offsets)).tobytes()
            for chunk in chunks
        ]
