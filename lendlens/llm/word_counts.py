"""Exact corpus word counts and a Laplace-smoothed unigram model, the baseline for other models.

Text is split on ASCII whitespace, with A-Z lowercased. An end-of-text token, represented by the
empty string, is appended to every text.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.corpus import sanitized_text
from lendlens.llm.workers import prepare_workers, share
from lendlens.sources.scratch import materialize

END = ""
_COMMON_WORD_BYTES = 32


def tokens(texts: pa.Array) -> arrays.DictionaryEncodedParts:
    """Tokenize each text into lowercase words followed by the end-of-text token."""
    words = arrays.split_words(pc.ascii_lower(texts))
    return arrays.DictionaryEncodedParts(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.index, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `word` and `count`, pre-aggregating before the shuffle."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_sliced_batches(batches, "text"):
            words = tokens(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.index)}
            )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_per_batch, "word string, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def laplace_unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    *passthrough_cols: Column | str,
    common_words: int = 500_000,
) -> DataFrame:
    """Return `passthrough_cols`, `n_tokens`, `n_known`, `train_tokens` and `base_score` per row.

    The score is the sum of log10((c + 1) / (N + V + 1)) over the text's tokens, where c is the
    token's count, N the sum of all counts and V the vocabulary size. Duplicate rows are preserved,
    null text is scored as just the end-of-text token, and every score is 0 if `counts` is empty.

    The `common_words` most frequent words are broadcast and the rest are joined. This gives the
    same result as joining every word, but shuffles few tokens and avoids skew from hot keys.
    """
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    short_words = counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    common_counts = share(
        docs.sparkSession, _most_frequent(short_words, common_words).toArrow()
    )

    @F.arrow_udf(
        "n_tokens long, n_common long, log_counts double, others array<string>"
    )
    def look_up_common_words(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            lambda chunk: _look_up(chunk, common_counts.value), texts
        )

    lookup_results = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*passthrough_cols).alias("carried"),
        look_up_common_words(sanitized_text()).alias("tokens"),
    )
    doc_stats = materialize(lookup_results)
    rare_word_stats = (
        doc_stats.select("row", F.explode("tokens.others").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_other"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_other"),
        )
    )
    log_counts = F.col("tokens.log_counts") + F.coalesce("log_other", F.lit(0.0))
    n_tokens = F.col("tokens.n_tokens")
    return doc_stats.join(rare_word_stats, "row", "left").select(
        "carried.*",
        n_tokens,
        (F.col("tokens.n_common") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` top words, using a count threshold from a 256-bucket histogram."""
    bucket = F.floor(4 * F.log2("count"))
    cumulative_words = 0
    for bucket_id, num_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > limit:
            return counts.filter(bucket > bucket_id)
    return counts


def _look_up(texts: pa.Array, common_counts: pa.Table) -> pa.Array:
    words = tokens(texts)
    indices = pc.index_in(words.distinct, value_set=common_counts["word"])
    counts = common_counts["count"].take(indices).fill_null(0).to_numpy()
    is_rare = (counts == 0)[words.index]
    rare_words = words.distinct.take(words.index[is_rare])
    return arrays.struct_array(
        n_tokens=np.diff(words.bounds),
        n_common=arrays.row_sums(~is_rare, words.bounds),
        log_counts=arrays.row_sums(np.log10(counts + 1)[words.index], words.bounds),
        others=arrays.list_array(
            rare_words, arrays.lengths_to_offsets(is_rare)[words.bounds]
        ),
    )
