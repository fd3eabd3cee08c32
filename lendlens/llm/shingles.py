"""Word shingling and cheap prefilters that select the sets worth comparing.

A *token* is the 64-bit hash of a shingle. Words are split on ASCII whitespace, with A-Z lowercased.
A text shorter than the shingle width produces a single shingle containing all of its words.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.corpus import text_hash, sanitized_text

# The prefilter can safely truncate tokens: a hash collision can only keep a text as a candidate.
_PROBE_BITS = 48


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens as a flat array with per-text offsets."""
    words = arrays.split_words(pc.ascii_lower(texts))
    vocabulary = arrays.to_python_list(words.distinct.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.index
    ]
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, width - lengths, 0).clip(0)
    hashes = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    word_offsets = arrays.lengths_to_offsets(lengths + padding)
    starts, tokens = arrays.window_hashes(hashes, word_offsets, width)
    tokens = tokens.view(np.int64)
    offsets = np.searchsorted(starts, word_offsets)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.append(tokens != np.roll(tokens, 1), True)
    is_first[offsets] = True
    return tokens[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]


def token_set(width: int) -> Column:
    """Return a column with the distinct tokens of `text`."""
    return _apply_shingle_udf("token_set", arrays.list_array, "array<long>", width)


def set_summary(width: int) -> Column:
    """Summarize the token set of `text` as `size`, 128-bit `fingerprint` and minimum (`least`)."""

    def summarize(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        sets = np.split(tokens, offsets[1:])[:-1]
        return arrays.struct_array(
            size=np.diff(offsets),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            least=np.append(tokens, 0)[offsets[:-1]],
        )

    return _apply_shingle_udf(
        "set_summary", summarize, "size long, fingerprint binary, least long", width
    )


def find_isolated_texts(docs: DataFrame, width: int, similarity_pct: int) -> DataFrame:
    """Return `text_hash` and `size` of texts guaranteed to match only their exact duplicates.

    At an 80% similarity threshold, at most 20% of a near-duplicate's tokens can be unique to it.
    Counting unique tokens in 30% of the hash range then prunes most texts without losing a match.
    """
    max_unique_pct = 100 - similarity_pct
    sample_cutoff = int(min(1.5 * max_unique_pct / 100 + 2**-16, 1) * 2**16)

    def sample_tokens(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_sampled = (tokens.view(np.uint64) >> _PROBE_BITS) < sample_cutoff
        probes = tokens[is_sampled] & (2**_PROBE_BITS - 1)
        return arrays.struct_array(
            size=np.diff(offsets),
            probes=arrays.list_array(
                probes, arrays.lengths_to_offsets(is_sampled)[offsets]
            ),
        )

    token_sample = _apply_shingle_udf(
        "probe_tokens", sample_tokens, "size long, probes array<long>", width
    )
    return (
        docs.select(text_hash().alias("text_hash"), token_sample.alias("set"))
        .select("text_hash", "set.size", F.explode_outer("set.probes").alias("token"))
        .groupBy("token")
        .agg(
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("other"),
            F.min("size").alias("size"),
        )
        .filter(F.col("text_hash") == F.col("other"))
        .groupBy("text_hash", "size")
        .agg(F.count("token").alias("own"))
        .filter(100 * F.col("own") > max_unique_pct * F.col("size"))
        .drop("own")
    )


def _apply_shingle_udf(
    name: str,
    transform: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
    width: int,
) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            lambda batch: transform(*shingle_sets(batch, width)), texts
        )

    compute.__name__ = name
    return F.arrow_udf(compute, return_type)(sanitized_text())
