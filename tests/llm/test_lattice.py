import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from lendlens.llm.corpus import get_tokenizer_path
from lendlens.llm.lattice import SubwordModel, fit_weights, lattice_score
from lendlens.llm.queries import PIECE_VOCABULARY
from lendlens.llm.word_counts import laplace_unigram_scores, count_words
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    generate_text,
    with_clashing_columns,
)

MODEL = SubwordModel.load(get_tokenizer_path(PIECE_VOCABULARY))
WEIGHTS = dict(zip(MODEL.pieces, np.exp(MODEL.log_weights)))


def split_words(text: str | None) -> list[bytes]:
    return re.findall(WORD.encode(), (text or "").encode().lower())


def enumerate_segmentations(remaining: bytes) -> Iterator[tuple[list[bytes], float]]:
    if not remaining:
        yield [], 1.0
    for piece in (remaining[:size] for size in range(1, len(remaining) + 1)):
        if piece in WEIGHTS:
            for pieces, weight in enumerate_segmentations(remaining[len(piece) :]):
                yield [piece, *pieces], WEIGHTS[piece] * weight


def test_weights_sum_to_one_and_cover_all_bytes():
    assert sum(WEIGHTS.values()) == pytest.approx(1)
    assert all(WEIGHTS[bytes([byte])] > 0 for byte in range(256))


def test_lattice_score_sums_over_all_segmentations(spark):
    texts = [
        *EDGE_CASE_TEXTS[:6],
        "Unbelievable",
        generate_text(1, 50),
        "twice",
        "twice",
    ]

    def brute_force_score(text: str | None) -> float:
        words = [*(b" " + word for word in split_words(text)), b"\n"]
        return sum(
            math.log10(sum(p for _, p in enumerate_segmentations(word)))
            for word in words
        )

    docs = with_clashing_columns(documents(spark, texts))
    scored_df = docs.select("text", lattice_score(spark, MODEL))
    assert_rows_equal(scored_df, [(text, brute_force_score(text)) for text in texts])


def test_expected_subword_counts_match_brute_force():
    word_counts = {"therein": 3, "née": 2}
    expected = Counter()
    for word, count in word_counts.items():
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for pieces, weight in segmentations:
            for piece in pieces:
                expected[piece] += count * weight / sum(p for _, p in segmentations)
    actual = MODEL.expected_uses(
        pa.array(word_counts), np.array(list(word_counts.values()))
    )
    assert actual == pytest.approx([expected[piece] for piece in MODEL.pieces])


def test_very_long_words_and_texts_do_not_underflow():
    scores = MODEL.log10_probabilities(pa.array(EDGE_CASE_TEXTS[-2:])).tolist()
    assert all(-1e6 < score < -1e3 for score in scores)


def test_each_training_pass_improves_held_out_likelihood(spark):
    word_counts_df = count_words(
        documents(spark, [generate_text(seed, 2000) for seed in range(10)])
    )
    models = [
        MODEL,
        *(fit_weights(MODEL, word_counts_df, n_passes) for n_passes in (1, 2)),
    ]
    held_out = pa.array([generate_text(99, 2000), generate_text(99, 2000)[::-1]])
    scores, reversed_text_scores = zip(
        *(model.log10_probabilities(held_out).tolist() for model in models)
    )
    assert (
        scores[0] < scores[1] < scores[2] and reversed_text_scores[2] < 1.5 * scores[2]
    )


def test_fitting_on_empty_corpus_leaves_weights_unchanged(spark):
    fitted_model = fit_weights(MODEL, count_words(documents(spark, [])))
    assert np.allclose(fitted_model.log_weights, MODEL.log_weights)


@pytest.mark.parametrize("common_words", [0, 30, 10**6])
def test_laplace_scores_are_independent_of_broadcast_size(spark, common_words):
    training_texts = [*EDGE_CASE_TEXTS, generate_text(1, 500)]
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 500), "ONE one", "ONE one"]
    word_counts = Counter(
        word for text in training_texts for word in [*split_words(text), None]
    )
    total, expected = word_counts.total(), []
    for text in texts:
        frequencies = [word_counts[word] for word in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(word_counts) + 1))
            for count in frequencies
        )
        expected.append(
            (None, len(frequencies), sum(map(bool, frequencies)), total, score)
        )
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    word_counts_df = count_words(
        with_clashing_columns(documents(spark, training_texts))
    )
    assert_rows_equal(
        laplace_unigram_scores(
            docs, word_counts_df, "doc_id", common_words=common_words
        ),
        expected,
    )
