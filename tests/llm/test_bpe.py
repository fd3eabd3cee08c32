import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlens.llm import arrays, chunks
from lendlens.llm.bpe import decode_ids, encode_texts, merge_symbols
from lendlens.llm.corpus import get_tokenizer_path
from lendlens.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from lendlens.llm.tokenizer import ChunkedTokenizer
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_PATH = get_tokenizer_path(BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *" \n\t\u00a0\u3000.,'<sA7é中😀\u0301",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=30), st.randoms(use_true_random=False))
def test_merge_symbols_matches_brute_force(symbols, rng):
    merges = {}
    for rank in range(12):
        merges.setdefault(
            (rng.randrange(3 + rank), rng.randrange(3 + rank)), (rank, 3 + rank)
        )
    expected = list(symbols)
    while candidates := [
        (merges[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in merges
    ]:
        (_, merged_symbol), position = min(candidates)
        expected[position : position + 2] = [merged_symbol]
    assert merge_symbols(symbols, merges) == expected


def test_encoding_matches_reference_tokenizer_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(3000), "twice", "twice"]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    result_df = decode_ids(encode_texts(docs, TOKENIZER_PATH), TOKENIZER_PATH)
    expected = [
        (
            text,
            REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )
        for text in texts
    ]
    assert result_df.columns == [*docs.columns, "decoded"]
    assert_rows_equal(result_df.select("text", "ids", "decoded"), expected)


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(spark):
    rng = random.Random(2)
    id_lists = [[rng.randrange(256) for _ in range(6)] for _ in range(500)] + [
        [31373, 10**6],
        [],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    decoded = [row.decoded for row in decode_ids(ids_df, TOKENIZER_PATH).collect()]
    assert decoded == [
        *REFERENCE_TOKENIZER.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), get_tokenizer_path(WORD_VOCABULARY))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_chunked_tokenizer_matches_reference_ids_and_offsets(name, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 5000)
    path = get_tokenizer_path(name)
    chunked_tokenizer = ChunkedTokenizer(path)
    reference_tokenizer = Tokenizer.from_file(path)
    for text in [*EDGE_CASE_TEXTS[1:], *generate_random_texts(2000)]:
        expected = reference_tokenizer.encode(text, add_special_tokens=False)
        assert chunked_tokenizer.ids(pa.array([text]))[0].tolist() == expected.ids
        assert list(zip(*chunked_tokenizer.spans(pa.array([text])))) == expected.offsets


def test_iter_slices_preserves_text_boundaries_and_order():
    texts = pa.array(
        ["", generate_text(1, 400), *(generate_text(seed, 5) for seed in range(40)), ""]
    )
    batches = [texts[row_slice] for row_slice in arrays.iter_slices(texts, 200)]
    assert len(batches) > 4 and pa.concat_arrays(batches) == texts
    assert all(len("".join(batch.to_pylist()[:-1])) < 200 for batch in batches)
