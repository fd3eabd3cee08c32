import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlens.llm.corpus import read_table, get_tokenizer_path
from lendlens.llm.packing import OpenBins, assemble_sequences, pack_documents
from lendlens.llm.queries import WORD_VOCABULARY
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_PATH = get_tokenizer_path(WORD_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def ids_of(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=300)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(sizes, max_open_bins):
    bins, open_loads, load_by_bin = OpenBins(12, max_open_bins), [], Counter()
    for size in sizes:
        best_fit_load = max(
            (load for load in open_loads if load + size <= 12), default=0
        )
        if best_fit_load:
            open_loads.remove(best_fit_load)
        open_loads = sorted(
            load for load in [*open_loads, best_fit_load + size] if load < 12
        )[:max_open_bins]
        bin_id, offset = bins.place(size)
        assert offset == best_fit_load == load_by_bin[bin_id]
        load_by_bin[bin_id] += size


def test_fullest_bin_closes_first():
    bins = OpenBins(capacity=10, limit=2)
    placements = [bins.place(size) for size in (6, 9, 7, 1, 4)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 6)]


@pytest.mark.parametrize("open_bins", [1, 64])
def test_packing_preserves_all_tokens_and_fills_sequences_contiguously(
    spark, open_bins
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n) for n in range(40)),
        "same",
        "same",
    ]
    doc_ids = [None, *range(len(texts) - 3), -1, -1]
    docs = with_clashing_columns(documents(spark, texts, doc_ids))
    pieces = pack_documents(docs, TOKENIZER_PATH, 64, open_bins).collect()
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            ids[start : start + 64],
        )
        for doc_id, ids in zip(doc_ids, map(ids_of, texts))
        for start in range(0, len(ids), 64)
    ]
    assert_rows_equal(
        [(*piece[:4], unpack_token_ids(piece.ids)) for piece in pieces], expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 64


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    docs = documents(spark, ["a b", "c d e f", None]).coalesce(1)
    (sequence,) = assemble_sequences(
        pack_documents(docs, TOKENIZER_PATH, capacity=9)
    ).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([1, 0, 2], [5, 3, 1])
    assert unpack_token_ids(sequence.ids) == ids_of("c d e f") + ids_of("a b") + [0]


def test_sample_corpus_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample_data
):
    docs = read_table(spark, str(sample_data / "sf0.01"), "documents")
    pieces = (
        pack_documents(docs, TOKENIZER_PATH).select("sequence_id", "length").collect()
    )
    min_sequences = math.ceil(sum(length for _, length in pieces) / 2048)
    assert len({sequence_id for sequence_id, _ in pieces}) <= 1.01 * min_sequences
