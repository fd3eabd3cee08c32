import random
import re
from collections import Counter
from itertools import combinations

import pytest

from lendlens.llm import set_join
from lendlens.llm.jaccard import drop_near_duplicates, jaccard_join, near_duplicates
from lendlens.llm.prefixes import PrefixScheme
from lendlens.llm.shingles import find_isolated_texts
from lendlens.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    generate_text,
    with_clashing_columns,
)


def build_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    shingle_sets = []
    for words in (
        re.findall(WORD.encode(), (text or "").encode().lower()) for text in texts
    ):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    return shingle_sets


def brute_force_clusters(
    texts: list[str | None], width: int = 5, similarity_pct: int = 80
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, width)
    components = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= similarity_pct * (
            len(a) + len(b) - overlap
        ):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize("pct", [30, 50, 80, 95, 100])
def test_similar_sets_share_signature_within_both_size_limits(pct):
    rng = random.Random(pct)
    scheme = PrefixScheme(pct, rare=2, common=4)
    n_similar_pairs = 0
    for _ in range(3000):
        vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(rng.randint(1, 90))]
        min_frequency = rng.randint(2, 5)
        frequency_by_token = {
            token: rng.randint(min_frequency, 6) for token in vocabulary
        }
        max_differences = len(vocabulary) * (100 - pct) // 100
        differing_tokens = sorted(
            vocabulary, key=lambda token: frequency_by_token[token] + 2 * rng.random()
        )[:max_differences]
        split_index = rng.randint(0, max_differences)
        a, b = set(vocabulary) - set(differing_tokens[:split_index]), set(
            vocabulary
        ) - set(differing_tokens[split_index:])
        size_limits = []
        for tokens in (a, b):
            frequencies, sorted_tokens = zip(
                *sorted((frequency_by_token[token], token) for token in tokens)
            )
            size_limits.append(
                scheme.signatures(len(tokens), sorted_tokens, frequencies)
            )
        n_similar_pairs += scheme.links(len(a & b), len(a), len(b))
        assert any(
            len(b) <= max_size and len(a) <= size_limits[1].get(signature, 0)
            for signature, max_size in size_limits[0].items()
        )
    assert n_similar_pairs == 3000


def test_combination_signatures_reduce_collisions_on_frequent_tokens():
    rng = random.Random(9)
    vocabulary = [rng.getrandbits(63) for _ in range(2000)]
    token_sets = [sorted(rng.sample(vocabulary, 100)) for _ in range(200)]

    def count_collisions(frequency: int) -> int:
        bucket_sizes = Counter()
        for tokens in token_sets:
            bucket_sizes.update(
                PrefixScheme().signatures(100, tokens, [frequency] * 100).keys()
            )
        return sum(size * (size - 1) for size in bucket_sizes.values())

    assert (
        count_collisions(frequency=2)
        > 5 * count_collisions(frequency=100)
        > 25 * count_collisions(frequency=10**4)
    )


@pytest.mark.parametrize(
    "width, scheme, quota",
    [
        (5, PrefixScheme(), 1024),
        (5, PrefixScheme(80, 2, 9), 1),
        (2, PrefixScheme(60, 1, 4), 2),
    ],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, width, scheme, quota
):
    monkeypatch.setattr(set_join, "_CELL_SIDE", 8)
    monkeypatch.setattr(set_join, "_BLOCK_SET_BITS", 5)
    rng = random.Random(quota)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b", "A\tb", "a b a b"]
    texts.append(apply_random_edits(EDGE_CASE_TEXTS[-1], 300, rng))
    for seed, n_words in enumerate([6, 12, 20, 35, 66, 130]):
        variants = [generate_text(seed + 1, n_words)]
        for _ in range(70):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 2 + n_words // 20), rng
                )
            )
        texts += variants
    rng.shuffle(texts)
    components_df = near_duplicates(
        with_clashing_columns(documents(spark, texts)), width, scheme, quota
    )
    assert_rows_equal(
        components_df.drop("text_hash"),
        brute_force_clusters(texts, width, scheme.similarity_pct),
    )


@pytest.mark.parametrize(
    "width, scheme", [(5, PrefixScheme()), (2, PrefixScheme(60, 1, 4))]
)
def test_jaccard_join_links_and_counts_match_brute_force(
    spark, monkeypatch, width, scheme
):
    monkeypatch.setattr(set_join, "_CELL_SIDE", 8)
    monkeypatch.setattr(set_join, "_BLOCK_SET_BITS", 4)
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed, n_words in enumerate([8, 30, 66, 130, 260]):
        variants = [generate_text(seed + 1, n_words)]
        for _ in range(50):
            variants.append(
                apply_random_edits(rng.choice(variants[:3]), rng.randint(0, 3), rng)
            )
        texts += variants
    rng.shuffle(texts)
    shingle_sets = build_shingle_sets(texts, width)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected_links, n_links = set(), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        union_size = len(a) + len(b) - overlap
        if overlap and 100 * overlap >= scheme.similarity_pct * union_size:
            n_links.update([i, j])
            if a != b:
                expected_links.add(
                    (
                        *sorted([canonical_ids[i], canonical_ids[j]]),
                        overlap,
                        union_size,
                        overlap / union_size,
                    )
                )

    result = jaccard_join(with_clashing_columns(documents(spark, texts)), width, scheme)
    assert len(expected_links) > 500
    assert_rows_equal(result.links, list(expected_links))
    assert_rows_equal(
        result.members,
        [
            (doc_id, len(shingles), canonical_ids[doc_id], n_links[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )


def test_jaccard_join_handles_duplicate_and_null_ids(spark):
    long_text = make_numbered_words(0, 104)
    short_text = make_numbered_words(0, 84)
    unrelated_text = make_numbered_words(200, 250)
    doc_ids, texts = zip(
        (7, long_text),
        (7, long_text),
        (None, short_text),
        (7, unrelated_text),
        (8, None),
        (9, ""),
    )
    members_df, links_df = jaccard_join(documents(spark, texts, doc_ids))
    assert_rows_equal(links_df, [(7, None, 80, 100, 0.8)])
    unmatched_rows = [(7, 46, 7, 0), (8, 0, 8, 0), (9, 0, 9, 0)]
    assert_rows_equal(
        members_df,
        [(7, 100, 7, 2), (7, 100, 7, 2), (None, 80, None, 2), *unmatched_rows],
    )


def test_jaccard_join_returns_empty_results_for_empty_input(spark):
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, [])))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    chain = [
        make_numbered_words(5000 + 10 * step, 5104 + 10 * step)
        for step in reversed(range(20))
    ]
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(200, 304),
        make_numbered_words(200, 283),
        *chain,
    ]
    rows = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, 0, 2, 3] + [4] * 20


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        pair_counts.extend(
            [materialized_df.count()] if "node_a" in materialized_df.columns else []
        )
        return materialized_df

    monkeypatch.setattr(set_join, "materialize", materialize_spy)
    near_duplicate_texts = [
        f"{make_numbered_words(0, 100)} own{n}" for n in range(2000)
    ]
    shared_passage_texts = [
        make_numbered_words(200, 290)
        + f" a{n} b{n} c{n}" * 5
        + f" {generate_text(n, 6)}"
        for n in range(2000)
    ]
    components_df = near_duplicates(
        documents(spark, near_duplicate_texts + shared_passage_texts + ["copy"] * 2000)
    )
    component_sizes = Counter(row.component_id for row in components_df.collect())
    assert Counter(component_sizes.values()) == {2000: 2, 1: 2000}
    assert 1999 <= sum(pair_counts) < 6000


def test_prefilter_finds_isolated_texts_despite_exact_duplicates(spark):
    texts = [
        make_numbered_words(0, 2000),
        make_numbered_words(0, 2000),
        make_numbered_words(3000, 4004),
        make_numbered_words(3000, 3804),
    ]
    assert_rows_equal(
        find_isolated_texts(documents(spark, texts), 5, 80).select("size"), [(1996,)]
    )


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    a, b, c, d = (
        make_numbered_words(start, start + 50) for start in (0, 100, 200, 300)
    )
    expected = [
        (1, a),
        (1, b),
        (None, c),
        (9, d),
        (4, None),
        (5, None),
        (6, ""),
        (7, " "),
    ]
    duplicates = [
        (1, a),
        (2, a + " more"),
        (3, b.upper()),
        (None, c),
        (None, d),
        (4, None),
    ]
    doc_ids, texts = zip(*duplicates, *expected)
    docs = with_clashing_columns(documents(spark, texts, doc_ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
