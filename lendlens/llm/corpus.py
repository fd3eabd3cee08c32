"""Corpus table access and conventions shared by all document operators.

A *document* is a row with `doc_id` and `text`. An operator reads only the columns it names,
so extra columns never collide with its own, and it treats null text as empty.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators.joins import broadcast_if_small
from lendlens.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_hash() -> Column:
    """Hash `text` to distinguish documents with duplicate or null ids without carrying the text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def assign_fold(n_folds: int) -> Column:
    """Return the document's zero-based fold: the CRC-32 of its id as a string, modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join documents to deduplicated results on `doc_id` (null-safe) and `text_hash`.

    Returns the joined DataFrame and the struct column that holds each row's result. The texts are
    not shuffled as long as the results are small enough to broadcast.
    """
    column_name = unique_column_name(docs, "finding")
    distinct_results = materialize(
        results.distinct().select(F.struct("*").alias(column_name))
    )
    result_col = F.col(column_name)
    join_condition = F.col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        text_hash() == result_col["text_hash"]
    )
    return (
        docs.join(broadcast_if_small(distinct_results), join_condition, how),
        result_col,
    )
