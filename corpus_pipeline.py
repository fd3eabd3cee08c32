"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.corpus import read_table
from lendlens.llm.jaccard import drop_near_duplicates
from lendlens.llm.pii import mask_pii
from lendlens.llm.quality import keep_good_quality
from lendlens.llm.queries import train_toxicity_model, build_training_pieces
from lendlens.llm.toxicity import keep_non_toxic
from lendlens.sources.scratch import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null or empty text. Duplicates are kept."""
    return keep_good_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Duplicates and null or empty text get no special handling."""
    return keep_non_toxic(docs, train_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. A text with no words is its own group."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute `n_chars`. All rows are kept, and null text stays null."""
    n_chars = F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    return mask_pii(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their ids and sequences. Null or empty text is one end token."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", deduplicate),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet in the shared directory.

    Each output is deleted once the next is written, so at most two exist at a time. The result is
    empty if the input is empty or a stage filters out every row.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
