import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlens.llm.attribution import (
    LINE_PATTERN,
    SENTENCE_PATTERN,
    field_token_counts,
    pattern_layout,
    section_token_counts,
)
from lendlens.llm.corpus import get_tokenizer_path
from lendlens.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

VOCABULARY = get_tokenizer_path(BYTE_VOCABULARY)
LAYOUT_DOCUMENT_SCHEMA = (
    "doc_id long, text string, layout array<struct<name: string, length: int>>"
)


def brute_force_attribution(token_spans, boundaries, rule) -> list[tuple]:
    counts = [[0, 0, 0.0] for _ in pairwise(boundaries)]
    for start, end in token_spans:
        overlaps = (
            min(end, right) - max(start, left) for left, right in pairwise(boundaries)
        )
        overlap_by_section = {
            i: overlap for i, overlap in enumerate(overlaps) if overlap > 0
        }
        section_by_rule = {
            "majority": max(overlap_by_section, key=overlap_by_section.get),
            "first": min(overlap_by_section),
        }
        counts[section_by_rule.get(rule, max(overlap_by_section))][0] += 1
        for i, overlap in overlap_by_section.items():
            counts[i][1] += len(overlap_by_section) > 1
            counts[i][2] += overlap / (end - start)
    return [
        (i, "part", *span, *counts[i]) for i, span in enumerate(pairwise(boundaries))
    ]


@pytest.mark.parametrize(
    "name, rule",
    [
        (BYTE_VOCABULARY, "majority"),
        (BYTE_VOCABULARY, "last"),
        (WORD_VOCABULARY, "first"),
    ],
)
def test_section_token_counts_match_brute_force(spark, name, rule):
    rng = random.Random(3)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows, expected = [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[1:-1], *(generate_text(seed, 8) for seed in range(40))]
    ):
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=9)), len(text)]
        rows.append(
            (
                doc_id,
                text,
                [("part", end - start) for start, end in pairwise(boundaries)],
            )
        )
        token_spans = reference_tokenizer.encode(text, add_special_tokens=False).offsets
        expected += [
            (doc_id, *row)
            for row in brute_force_attribution(token_spans, boundaries, rule)
        ]
    docs = spark.createDataFrame(rows, LAYOUT_DOCUMENT_SCHEMA).coalesce(2)
    assert_rows_equal(
        section_token_counts(docs, F.col("layout"), get_tokenizer_path(name), rule),
        expected,
    )


def test_invalid_layouts_are_clipped_or_padded_to_text_length(spark):
    layouts = [
        None,
        [],
        [("a", 5)],
        [("a", 99), ("b", 3)],
        [None, (None, -4), ("c", None)],
    ]
    rows = [
        (doc_id, "hello world", layout) for doc_id, layout in enumerate(layouts)
    ] + [(None,) * 3] * 2
    docs = spark.createDataFrame(rows, LAYOUT_DOCUMENT_SCHEMA).coalesce(1)
    counts_df = section_token_counts(docs, F.col("layout"), VOCABULARY)
    assert [tuple(row[:6]) for row in counts_df.collect()] == [
        (0, 0, None, 0, 11, 2),
        (1, 0, None, 0, 11, 2),
        (2, 0, "a", 0, 5, 1),
        (2, 1, None, 5, 11, 1),
        (3, 0, "a", 0, 11, 2),
        (3, 1, "b", 11, 11, 0),
        (4, 0, None, 0, 0, 0),
        (4, 1, None, 0, 0, 0),
        (4, 2, "c", 0, 0, 0),
        (4, 3, None, 0, 11, 2),
        (None, 0, None, 0, 0, 0),
        (None, 0, None, 0, 0, 0),
    ]


@pytest.mark.parametrize("pattern", [LINE_PATTERN, SENTENCE_PATTERN])
def test_pattern_layout_covers_full_text_and_preserves_token_totals(spark, pattern):
    texts = [*EDGE_CASE_TEXTS, "a.b" * 50_000, "?! ... a.\n\nb", ". " * 50_000]
    docs = with_clashing_columns(documents(spark, texts))
    reference_tokenizer = Tokenizer.from_file(VOCABULARY)
    covered_chars = F.sum(
        F.when(F.col("name") == "part", F.col("end") - F.col("start")).otherwise(0)
    )
    counts_df = section_token_counts(docs, pattern_layout(pattern, "part"), VOCABULARY)
    totals_df = counts_df.groupBy("doc_id").agg(
        covered_chars, F.sum("n_tokens"), F.sum("token_share")
    )
    sizes = [
        (len(text or ""), len(reference_tokenizer.encode(text or ""))) for text in texts
    ]
    assert_rows_equal(
        totals_df,
        [(doc_id, *size, float(size[1])) for doc_id, size in enumerate(sizes)],
    )


def test_token_spanning_separator_is_attributed_to_field_containing_its_word(spark):
    docs = spark.createDataFrame(
        [(1, "Hello", "big world")], ["doc_id", "title", "text"]
    )
    assert_rows_equal(
        field_token_counts(docs, ["title", "text"], VOCABULARY, separator=" "),
        [(1, 0, "title", 0, 6, 1, 1, 1.25), (1, 1, "text", 6, 15, 2, 1, 1.75)],
    )
