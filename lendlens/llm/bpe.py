"""Byte-level BPE encoding and decoding, with token ids that match the `tokenizers` library.

Neither operation shuffles. The vocabulary, whose size is fixed by its file, is broadcast.
"""

import json
import re
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lendlens.llm import arrays
from lendlens.llm.chunks import Chunker, EncodingCache
from lendlens.llm.corpus import sanitized_text
from lendlens.llm.workers import share

# Maps a pair of adjacent token ids to (merge rank, merged token id).
type Merges = dict[tuple[int, int], tuple[int, int]]

_TOMBSTONE = -1
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(
    docs: DataFrame, vocabulary_file: str, output: str = "ids"
) -> DataFrame:
    """Add the token ids of each full `text` as column `output`, replacing it if it exists.

    Rows are encoded independently, so duplicates are preserved. Null or empty text produces no
    ids. Special tokens are not added, but any that appear literally in the text get their own id.
    """
    encoder = share(docs.sparkSession, _Encoder(_read_vocabulary(vocabulary_file)))

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(encoder.value.encode, texts)

    return docs.withColumn(output, bpe_encode.asNondeterministic()(sanitized_text()))


def decode_ids(
    df: DataFrame, vocabulary_file: str, output: str = "decoded"
) -> DataFrame:
    """Add the text decoded from each row's `ids` as column `output`, replacing it if it exists.

    Null or empty `ids` decode to an empty string. Null and out-of-vocabulary ids are
    skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decode_table = share(
        df.sparkSession, _build_decode_table(_read_vocabulary(vocabulary_file))
    )

    @F.arrow_udf("binary")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return arrays.map_slices(
            lambda part: _concat_token_bytes(part, decode_table.value), ids
        )

    decoded = bpe_decode(F.col("ids").cast("array<int>"))
    return df.withColumn(output, F.make_valid_utf8(decoded.cast("string")))


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply merges in ascending rank order, breaking ties left to right, in O(n log n).

    The symbols form a doubly linked list, and a heap holds the candidate merges. An entry whose
    pair has changed since it was pushed is stale and is skipped when popped.
    """
    size, get_merge = len(symbols), merges.get
    pairs = enumerate(map(get_merge, zip(symbols, symbols[1:])))
    heap = [(merge[0], left, merge) for left, merge in pairs if merge]
    heapify(heap)
    # A single sentinel terminates both ends of the list, as index `size` and as index -1.
    symbols = [*symbols, _TOMBSTONE]
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 2))
    while heap:
        _, left, merge = heappop(heap)
        right = next_idx[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if merge := get_merge((symbols[before], symbols[left])):
            heappush(heap, (merge[0], before, merge))
        if merge := get_merge((symbols[left], symbols[after])):
            heappush(heap, (merge[0], left, merge))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _Encoder:
    """Splits chunks into special tokens and words, then applies BPE merges to each word."""

    def __init__(self, spec: dict):
        self._ids = ids = spec["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer: what counts as a letter depends on the Unicode version.
        self._word_splitter = ByteLevel(add_prefix_space=False)
        self._chunker, self._memo = Chunker(self._special), EncodingCache(
            self._encode_chunks, "i4"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = self._chunker.cut(texts)
        ids, bounds = self._memo.expand(chunks)
        return arrays.list_array(ids, bounds[chunks.bounds])

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [self._encode_chunk(chunk) for chunk in chunks]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("i")
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for word, _ in self._word_splitter.pre_tokenize_str(part):
                ids.extend(
                    merge_symbols([self._ids[byte] for byte in word], self._merges)
                )
        return ids.tobytes()


def _read_vocabulary(path: str) -> dict:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return spec


def _build_decode_table(spec: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final empty entry for unknown ids."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    vocabulary = spec["model"]["vocab"]
    special_tokens = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    id_to_bytes = special_tokens | {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
        if token_id not in special_tokens
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )


def _concat_token_bytes(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    unsigned_ids = pc.fill_null(ids.flatten(), -1).to_numpy().view(np.uint32)
    data, bounds = arrays.raw_bytes(
        decode_table.take(np.minimum(unsigned_ids, len(decode_table) - 1))
    )
    return arrays.binary_array(data, bounds[arrays.list_offsets(ids)]).cast(pa.binary())
