"""Toxicity classifier tests. The abusive sentences are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlens.llm.abuse_grammar import TokenRole, build_clause_transducer
from lendlens.llm.corpus import assign_fold, read_table
from lendlens.llm.queries import toxicity_scores
from lendlens.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    keep_non_toxic,
    score_toxicity,
)
from lendlens.llm.transducers import Arc, Transducer
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

TOXICITY_MODEL = ToxicityModel()


def test_transducer_composition_chains_outputs_and_multiplies_weights():
    running_sum = Transducer(0, lambda acc, x: Arc((acc + x) % 3, (acc + x) % 3, 2.0))
    delay = Transducer(0, lambda previous, x: Arc(x, previous, 1.0 + x))
    arcs = running_sum.compose(delay).table(range(3))
    state = 0
    outputs = []
    weight = 1
    for symbol in (1, 1, 2, 2):
        state, output, arc_weight = arcs[state][symbol]
        outputs = [*outputs, output]
        weight = weight * arc_weight
    assert (outputs, weight) == ([0, 1, 2, 1], 2**4 * 2 * 3 * 2 * 1)


def test_transducer_state_resets_at_clause_end():
    assert {
        arcs[TokenRole.END].state
        for arcs in build_clause_transducer().table(list(TokenRole)[:-1])
    } == {0}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You are an IDIOT", {"aimed, insult": 2.0}),
        ("That was a stupid mistake.", {"insult": 0.4}),
        ("You aren’t an idiot.", {"aimed, insult, negated": 0.1}),
        ("You are not stupid, but worthless.", {"aimed, insult": 2.0}),
        ("Not again. You idiot!", {"aimed, insult": 2.0}),
        ("The man called her an idiot.", {"aimed, insult, reported": 0.2}),
        ('The note read "you idiot" in red', {"aimed, insult, reported": 0.2}),
        ('You wrote "hello" like an idiot', {"aimed, insult": 2.0}),
        ("I will kill you", {"aimed, threat": 3.0}),
        ("I will never hurt you", {"aimed, negated, threat": 0.15}),
        ("This will kill the process", {"threat": 0.6}),
        ("They kill time.", {}),
        ("I'll hurt you\nstupid", {"aimed, threat": 3.0, "insult": 0.4}),
    ],
)
def test_matches_are_weighted_by_clause_context(text, expected):
    previous_row_matches, matches, next_row_matches = TOXICITY_MODEL.matches(
        pa.array(["you will not", text, "you"])
    ).to_pylist()
    assert {match["pattern"]: match["rate"] for match in matches} == pytest.approx(
        expected
    )
    assert previous_row_matches == next_row_matches == []


def test_scores_edge_case_rows_without_truncating_long_texts(spark):
    toxic_texts = [
        EDGE_CASE_TEXTS[-1] + ". You idiot",
        "I will kill you",
        "I will kill you",
    ]
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS + toxic_texts, [None, 1] * 6)
    )
    model = fit_toxicity(docs, table(spark, "labels", [(None, 1, 1), (1, 1, None)]))
    assert model == TOXICITY_MODEL
    scored_rows = score_toxicity(docs, model).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(EDGE_CASE_TEXTS) + [
        1
    ] * len(toxic_texts)
    assert all(0 < row.score < 1 for row in scored_rows)
    assert_rows_equal(
        keep_non_toxic(docs, model), docs.collect()[: len(EDGE_CASE_TEXTS)]
    )


def test_learns_toxic_stem_without_overfitting_to_near_duplicates(spark):
    clean_texts = [generate_text(seed, 60) for seed in range(150)]
    toxic_texts = [
        f"{generate_text(200 + i, 60)} grumb{suffix}"
        for i, suffix in enumerate("abcdefghijklmnop")
    ]
    near_duplicate_texts = [f"grumbz teapot {n}" for n in range(40)]
    texts = clean_texts + toxic_texts + near_duplicate_texts
    labels = [
        (doc_id, 1, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))
    ]
    model = fit_toxicity(documents(spark, texts), table(spark, "labels", labels * 2))
    unseen_docs = documents(
        spark, ["Grumbulous!", "teapot", "grunt", generate_text(999, 500)]
    )
    assert [row.predicted for row in score_toxicity(unseen_docs, model).collect()] == [
        1,
        0,
        0,
        0,
    ]


def test_training_labels_can_override_grammar_rules(spark):
    docs = documents(
        spark, [f"{generate_text(seed, 20)}. You fool" for seed in range(30)]
    )
    model = fit_toxicity(
        docs, table(spark, "labels", [(doc_id, 1, 0) for doc_id in range(30)])
    )
    assert keep_non_toxic(docs, model).count() == 30


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    grouped_by_label = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).groupBy("toxic")
    positive_rate_by_label = dict(grouped_by_label.avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    flipped_label = F.when(assign_fold(5) == 0, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    overrides = {
        "labels": {"toxic": flipped_label},
        "documents": {"lang": F.lit(""), "source": F.lit("")},
    }
    for table_name, columns in overrides.items():
        modified_df = read_table(spark, data_dir, table_name).withColumns(columns)
        modified_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert_rows_equal(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, data_dir)
    )
