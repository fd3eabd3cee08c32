"""Corpus pipeline tests. The insult and email address are synthetic test data."""

import corpus_pipeline
from lendlens.sources.files import Folder
from lendlens.sources.scratch import materialize, get_checkpoint_dir
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    document_rows,
    generate_text,
    table,
    with_clashing_columns,
    write_corpus,
)

CLEAN_ROWS = document_rows(
    [*(generate_text(seed, 120) for seed in range(30)), generate_text(30, 30_000)]
)
EDGE_CASE_TEXTS = {
    100: None,
    101: "",
    102: generate_text(102, 120).replace(" ", "### "),
    103: generate_text(103, 120) + ". You idiot.",
    104: generate_text(103, 120),
    105: generate_text(1, 120) + " more",
    106: generate_text(106, 120) + " ann@example.org",
}
ROWS = CLEAN_ROWS + document_rows(EDGE_CASE_TEXTS.values(), EDGE_CASE_TEXTS)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [*ROWS, CLEAN_ROWS[0], (None, generate_text(200, 120), None, None, None)]
    docs = input_df = with_clashing_columns(table(spark, "documents", rows))
    data_dir = write_corpus(tmp_path)
    expected_ids = [row[:1] for row in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[100, 101, 102], [103], [0, 105], []]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove((doc_id,))
        assert docs.dtypes == input_df.dtypes
        assert_rows_equal(docs.select("doc_id"), expected_ids)
    masked_text = generate_text(106, 120) + " [EMAIL]"
    changed_df = docs.exceptAll(input_df).select("doc_id", "text", "n_chars")
    assert_rows_equal(
        changed_df,
        [
            (i, text, len(text))
            for i, text in [(106, masked_text), (None, generate_text(200, 120))]
        ],
    )
    assert_rows_equal(
        corpus_pipeline.pack(spark, docs, data_dir)
        .filter("piece = 0")
        .select("doc_id"),
        expected_ids,
    )


def test_run_packs_and_materializes_only_documents_passing_all_stages(spark, tmp_path):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    initial_table_count = len(checkpoint_dir.glob("*/rows"))
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=ROWS)
    ).collect()
    assert {piece.doc_id for piece in pieces} == {*range(len(CLEAN_ROWS)), 104, 106}
    assert len(checkpoint_dir.glob("*/rows")) == initial_table_count + 1
    assert checkpoint_dir.glob(
        "*/lendlens-*.zip"
    ), "executors that start later still need the code"


def test_run_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
