"""Toxicity scoring based on a weighted grammar of abusive clauses.

The model learns two things from labeled examples: insult stems missing from its lexicon, in any
language, and a calibrated weight for each clause pattern. Each score depends only on its text, so
scoring needs no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.abuse_grammar import (
    ENGLISH_LEXICON,
    TokenRole,
    build_clause_transducer,
)
from lendlens.llm.chunks import Chunker, EncodingCache
from lendlens.llm.corpus import sanitized_text
from lendlens.llm.transducers import Arc
from lendlens.llm.workers import share
from lendlens.operators.joins import broadcast_if_small
from lendlens.operators.totals import union_tables
from lendlens.sources.scratch import materialize

THRESHOLD = 0.5
# A stem is a proper prefix of a word with one of these lengths, or a whole word plus a space.
STEM_LENGTHS = range(3, 8)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:'\p{L}++)?"
_TOKEN_PATTERN = regex.compile(rf"{_WORD_PATTERN}|\n|\S")
_MATCHES_TYPE = pa.list_(pa.struct([("pattern", pa.string()), ("rate", pa.float64())]))
_NO_MATCH = "no match"
_PRIOR_BACKGROUND = 0.02
_FITTING_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon by token role, learned stems, and learned rates that override grammar weights."""

    words: Mapping[TokenRole, str] = field(default_factory=ENGLISH_LEXICON.copy)
    stems: frozenset[str] = frozenset()
    rates: Mapping[str, float] = field(default_factory=dict)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the pattern and rate of every clause that the grammar matches."""
        chunks = Chunker().cut(texts)
        roles, offsets = self._memo.expand(chunks)
        offsets = offsets[chunks.bounds]
        roles = np.insert(roles, offsets[1:], TokenRole.END)
        offsets = offsets + np.arange(len(offsets))

        # A clause without any of these roles has weight 0, so it can be skipped.
        triggers = np.flatnonzero(
            np.isin(roles, [TokenRole.INSULT, TokenRole.LEARNED, TokenRole.VIOLENCE])
        )
        clause_offsets = np.append(0, np.flatnonzero(roles == TokenRole.END) + 1)
        clause_indices = np.unique(np.searchsorted(clause_offsets, triggers, "right"))
        starts = clause_offsets[clause_indices - 1]
        ends = clause_offsets[clause_indices]
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, start, end in zip(
            np.searchsorted(offsets, ends) - 1, starts, ends
        ):
            matches_by_text[text_idx].extend(
                self._read_clause(roles[start:end].tobytes())
            )
        return pa.array(matches_by_text, _MATCHES_TYPE)

    def _read_clause(self, roles: bytes) -> Iterator[tuple[str, float]]:
        transitions, state, weight = self._table, 0, 1.0
        for role in roles:
            state, output, arc_weight = transitions[state][role]
            weight *= arc_weight
        if weight:
            pattern = ", ".join(sorted(output))
            yield pattern, self.rates.get(pattern, weight)

    @cached_property
    def _table(self) -> list[list[Arc]]:
        return build_clause_transducer().table(
            [role for role in TokenRole if role is not TokenRole.HIT]
        )

    @cached_property
    def _memo(self) -> EncodingCache:
        role_by_word = {
            word: role
            for role, words in self.words.items()
            for word in words.split(" ")
        }
        stem_prefixes = {stem[: STEM_LENGTHS[0]] for stem in self.stems}

        def classify_token(token: str) -> TokenRole:
            whole_word_stem = token + " "
            if whole_word_stem[: STEM_LENGTHS[0]] in stem_prefixes:
                if self.stems & {
                    whole_word_stem,
                    *(token[:n] for n in STEM_LENGTHS if n < len(token)),
                }:
                    return role_by_word.get(token, TokenRole.LEARNED)
            return role_by_word.get(token, TokenRole.WORD)

        def encode_roles(chunk: str) -> bytes:
            return bytes(
                map(
                    classify_token,
                    _TOKEN_PATTERN.findall(chunk.lower().replace("’", "'")),
                )
            )

        return EncodingCache(lambda chunks: map(encode_roles, chunks), "u1")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_examples: int = 2,
    min_precision: float = 0.9,
    lexicon: Mapping[TokenRole, str] = ENGLISH_LEXICON,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

    Documents are sampled by a hash of `doc_id` and deduplicated by text. Rows without an id or
    label are ignored, and an id with conflicting labels counts as toxic. A stem is learned if at
    least `min_precision` of the examples containing it are toxic, and it is among the strongest
    stems in at least `min_examples` of them. With no examples, the model uses only the grammar.
    """
    sampled_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("example"), "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    model = ToxicityModel(lexicon, _learn_stems(examples, min_examples, min_precision))
    return replace(model, rates=_learn_rates(examples, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `matches` (pattern and rate per clause), `score` from 0 to 1, and `predicted`.

    Existing columns with those names are overwritten. The score is 1 - exp(-sum of rates), and
    `predicted` is 1 if it is at least 0.5. A text with no match, including a null or empty one,
    gets the background rate. Rows are scored independently, so duplicates are preserved.
    """
    matched = docs.withColumn(
        "matches", _match_clause_patterns(docs.sparkSession, model)
    )
    scored = matched.withColumn("score", _score(F.col("matches"), model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_non_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that `score_toxicity` predicts as 0, unchanged and including duplicates."""
    return docs.filter(
        _score(_match_clause_patterns(docs.sparkSession, model), model) < THRESHOLD
    )


def _match_clause_patterns(spark: SparkSession, model: ToxicityModel) -> Column:
    shared_model = share(spark, replace(model))

    @F.arrow_udf("array<struct<pattern: string, rate: double>>")
    def match_clauses(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(shared_model.value.matches, texts)

    return match_clauses(sanitized_text())


def _score(matches: Column, model: ToxicityModel) -> Column:
    background_rate = F.lit(model.rates.get(_NO_MATCH, _PRIOR_BACKGROUND))
    return -F.expm1(
        -F.aggregate(matches["rate"], background_rate, lambda acc, rate: acc + rate)
    )


def _learn_stems(
    examples: DataFrame, min_examples: int, min_precision: float
) -> frozenset[str]:
    """Select stems that are among the strongest in toxic examples and rare in non-toxic ones.

    A stem that always co-occurs with the same stronger stem adds no signal and is dropped. This
    excludes rare but harmless words from a toxic text that has many near-duplicates.
    """
    normalized_text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    words = F.array_distinct(
        F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0)
    )
    stems = F.flatten(F.transform(words, _candidate_stems))
    toxic_stems = (
        examples.filter("toxic")
        .select("example", F.explode_outer(stems).alias("stem"))
        .groupBy("stem", "example")
        .count()
    )
    non_toxic_stems = examples.filter("NOT toxic").select(
        F.explode_outer(F.array_distinct(stems))
    )
    # Use integers so that equal evidence ties exactly, regardless of summation order.
    strength = F.sum(F.coalesce(F.floor(100 * F.log2(F.col("count") + 1)), F.lit(-200)))
    candidates = materialize(
        union_tables([toxic_stems, non_toxic_stems.toDF("stem")], fill_missing=True)
        .groupBy("stem")
        .agg(
            F.count("example").alias("toxic"),
            F.count("*").alias("n"),
            strength.alias("strength"),
        )
        .filter(
            F.col("toxic")
            >= F.greatest(F.lit(min_examples), min_precision * F.col("n"))
        )
        .select("stem", "strength")
    )
    max_strength = F.max("strength").over(Window.partitionBy("example"))
    selected_stems = (
        toxic_stems.join(broadcast_if_small(candidates), "stem")
        .withColumn("best", max_strength)
        .filter(2 * F.col("strength") > F.col("best"))
        .groupBy("stem", "strength")
        .agg(
            F.count("*").alias("votes"),
            F.min("best").alias("least"),
            F.max("best").alias("most"),
        )
        .filter(F.col("votes") >= min_examples)
        .filter(
            (F.col("least") == F.col("strength")) | (F.col("least") < F.col("most"))
        )
    )
    strength_by_stem = dict(selected_stems.select("stem", "strength").collect())
    redundant_prefixes = {
        stem[:n]
        for stem, strength in strength_by_stem.items()
        for n in range(len(stem))
        if strength_by_stem.get(stem[:n], 0) <= strength
    }
    return frozenset(strength_by_stem) - redundant_prefixes


def _candidate_stems(word: Column) -> Column:
    prefixes = F.array(*(F.substring(word, 1, n) for n in STEM_LENGTHS))
    return F.array_append(F.array_remove(prefixes, word), F.concat(word, F.lit(" ")))


def _learn_rates(examples: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Fit each pattern's rate by EM, using its grammar weight as a prior with pseudocount 1."""
    matched = examples.withColumn(
        "found", _match_clause_patterns(examples.sparkSession, model)
    )
    background_match = F.struct(
        F.lit(_NO_MATCH).alias("pattern"), F.lit(_PRIOR_BACKGROUND).alias("rate")
    )
    clauses = matched.select(
        "example", "toxic", F.inline(F.array_append("found", background_match))
    )
    clause_counts = clauses.groupBy(clauses.columns).count().toArrow()
    is_toxic, weights, counts = (
        clause_counts[name].to_numpy() for name in ("toxic", "rate", "count")
    )
    example_idx = np.unique_inverse(clause_counts["example"].to_numpy()).inverse_indices
    patterns, first_idx, pattern_idx, _ = np.unique_all(
        clause_counts["pattern"].to_numpy()
    )
    rates = prior = weights[first_idx]
    for _ in range(_FITTING_STEPS):
        expected_counts = counts * rates[pattern_idx]
        posterior_counts = (
            is_toxic
            * expected_counts
            / -np.expm1(-np.bincount(example_idx, expected_counts))[example_idx]
        )
        rates = (np.bincount(pattern_idx, posterior_counts) + prior) / (
            np.bincount(pattern_idx, counts) + 1
        )
    return dict(zip(patterns.tolist(), rates.tolist()))
