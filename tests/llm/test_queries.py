import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlens.llm import queries, sql
from lendlens.llm.corpus import read_table, get_tokenizer_path
from tests.compare import assert_rows_equal, connect_duckdb
from tests.llm.corpora import EDGE_CASE_TEXTS, document_rows, write_corpus


@pytest.fixture(scope="module", params=["sample", "odd"])
def corpus(request, sample_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    vectors = [
        [0.5, -0.5],
        None,
        [0.5, None],
        [math.nan, 0.0],
        [0.0, 0.0],
        [0.5, -0.5],
        [1.0, 1.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=document_rows(EDGE_CASE_TEXTS * 2),
        pages=enumerate([None, "", "x://A.net", "x://a.net/", "x://example.net/en/?#"]),
        embeddings=zip(range(0, 70, 10), vectors),
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.lattice_likelihood, sql.ADD_ONE_SCORES, id="add-one scores"
        ),
        pytest.param(queries.url_verdicts, sql.URL_VERDICTS, id="URL verdicts"),
        pytest.param(
            queries.nearest_vectors, sql.NEAREST_VECTORS, id="nearest vectors"
        ),
        pytest.param(
            queries.duplicate_components, sql.DUPLICATE_COMPONENTS, id="components"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    connection = connect_duckdb(corpus)
    expected = connection.sql(statement)
    assert_rows_equal(
        query(spark, corpus).select(expected.columns), expected.fetchall()
    )


def test_token_id_checksums_match_reference_tokenizer(spark, corpus):
    def encode_corpus(tokenizer_name: str) -> list[tuple]:
        reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
        rows = (
            read_table(spark, corpus, "documents")
            .select("doc_id", "text")
            .fillna("")
            .collect()
        )
        return [
            (*row, reference_tokenizer.encode(row.text, add_special_tokens=False).ids)
            for row in rows
        ]

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_round_trips = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encode_corpus(queries.BYTE_VOCABULARY)
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, corpus), expected_round_trips)
    expected_pieces = [
        (doc_id, start, zlib.crc32(np.array([*ids, 0], "<u4")[start : start + 2048]))
        for doc_id, _, ids in encode_corpus(queries.WORD_VOCABULARY)
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert_rows_equal(
        queries.packed_pieces(spark, corpus).select("doc_id", "start", "ids_crc32"),
        expected_pieces,
    )


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (queries.bpe_round_trip, 2),
        (queries.packed_pieces, 1),
        (queries.sentence_token_counts, 1),
        (queries.toxicity_scores, 1),
        (queries.url_verdicts, 0),
    ],
)
def test_plan_has_no_shuffles_joins_or_repeated_udfs(
    spark, sample_data, query, python_steps
):
    result_df = query(spark, str(sample_data / "sf0.001"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Join", plan)
    assert len(re.findall("EvalPython|MapInArrow", plan)) == python_steps
    assert plan.count("bpe_encode(") <= 1
