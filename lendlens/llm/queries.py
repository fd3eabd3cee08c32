"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.attribution import (
    SENTENCE_PATTERN,
    pattern_layout,
    section_token_counts,
)
from lendlens.llm.bpe import decode_ids, encode_texts
from lendlens.llm.corpus import assign_fold, read_table, get_tokenizer_path
from lendlens.llm.jaccard import near_duplicates
from lendlens.llm.lattice import SubwordModel, fit_weights, lattice_score
from lendlens.llm.packing import pack_documents
from lendlens.llm.pii import find_pii
from lendlens.llm.pii_kinds import KINDS
from lendlens.llm.search import quantize, top_k_search
from lendlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lendlens.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from lendlens.llm.word_counts import laplace_unigram_scores, count_words

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of its ids and text."""
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path)
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encoded, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the subword lattice and a Laplace-smoothed unigram word model.

    Both are trained on six of seven folds; documents in the remaining fold are marked `held_out`.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    counts = count_words(docs.filter(~held_out))
    model = fit_weights(SubwordModel.load(get_tokenizer_path(PIECE_VOCABULARY)), counts)
    score = lattice_score(spark, model).alias("score")
    scored = laplace_unigram_scores(
        docs, counts, "doc_id", held_out.alias("held_out"), score
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page; pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Run `pack_documents` with the production vocabulary and add a CRC-32 of each piece's ids."""
    pieces = pack_documents(docs, get_tokenizer_path(WORD_VOCABULARY))
    source_cols = ("doc_id", "piece", "start", "length")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*source_cols, checksum, "sequence_id", "offset", "ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every twentieth embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, marking the fold whose labels were `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        "predicted",
        F.size("matches").alias("n_clauses"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on `docs` and the labels in `data_dir`, holding out one fold in five for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_holdout()))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of the base spans."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.base),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 80% Jaccard similarity on five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence, assigning each to the sentence with most of its characters."""
    docs = read_table(spark, data_dir, "documents")
    layout = pattern_layout(SENTENCE_PATTERN, "sentence")
    return section_token_counts(docs, layout, get_tokenizer_path(BYTE_VOCABULARY))


def _is_holdout() -> Column:
    return assign_fold(5).eqNullSafe(0)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
