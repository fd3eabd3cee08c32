"""Test subtotal merging and percentage shares on tables small enough to verify by hand."""

from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import round_percent, share_of_total
from lendlens.operators.totals import union_tables, union_partials
from lendlens.plans.charts import LIVE_CHARTS, charts_for_scope, refresh_charts
from lendlens.plans.headline import lifetime_totals
from lendlens.sources.warehouse import Warehouse
from tests.builders import fact, make_df
from tests.compare import assert_rows_equal


def make_gender_facts(spark, rows):
    facts = [fact(gender=g, borrowers=b, disbursed=Decimal(d)) for g, b, d in rows]
    return make_df(spark, facts)


def build_gender_chart(spark, history, current, merge="distinct"):
    facts = [make_gender_facts(spark, history), make_gender_facts(spark, current)]
    return charts_for_scope(facts, "all", ["gender"], merge).drop("chart_type", "scope")


CASES = {
    "a subtotal that is identical in both tables counts once, but stays in the total": (
        [("F", 10, 100), ("M", 5, 50)],
        [("F", 10, 100), ("M", 15, 70)],
        [("F", 10, 100, 25), ("M", 20, 120, 50)],
    ),
    "identical tables count once": (
        [("F", 3, 30), ("M", 1, 10)],
        [("F", 3, 30), ("M", 1, 10)],
        [("F", 3, 30, 75), ("M", 1, 10, 25)],
    ),
    "halves go up, so shares can add up to 101": (
        [("F", 1, 10), ("M", 7, 70)],
        [],
        [("F", 1, 10, 13), ("M", 7, 70, 88)],
    ),
    "a half that floating point would miss": (
        [("F", 29, 1)],
        [("M", 171, 1)],
        [("F", 29, 1, 15), ("M", 171, 1, 86)],
    ),
    "no borrowers, no shares": ([("F", 0, 10)], [], [("F", 0, 10, None)]),
    "null borrowers are a share of 0, and null labels join the empty one": (
        [("F", None, 5), (None, 1, 1)],
        [("", 3, 3)],
        [("F", None, 5, 0), ("", 4, 4, 100)],
    ),
    "a null label and an empty one are not the same subtotal": (
        [(None, 2, 2)],
        [("", 2, 2), ("F", 4, 4)],
        [("", 4, 4, 50), ("F", 4, 4, 50)],
    ),
    "no facts, no rows": ([], [], []),
}


@pytest.mark.parametrize("history, current, expected", CASES.values(), ids=list(CASES))
def test_gender_chart(spark, history, current, expected):
    assert_rows_equal(build_gender_chart(spark, history, current), expected)


def test_merge_all_does_not_deduplicate_subtotals(spark):
    chart = build_gender_chart(
        spark, [("F", 10, 100), ("M", 5, 50)], [("F", 10, 100)], merge="all"
    )
    assert_rows_equal(chart, [("F", 20, 200, 80), ("M", 5, 50, 20)])


def test_shares_round_half_away_from_zero_and_do_not_overflow(spark):
    df = make_df(
        spark,
        [(-1, 8), (1, -8), (2**62, 2**63 - 1), (1, None)],
        "part long, total long",
    )
    shares = df.select(round_percent(share_of_total("part", "total")))
    assert [row[0] for row in shares.collect()] == [-13, -13, 50, None]


@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["F", "", None]), st.integers(-2, 3), st.integers(0, 2)
        ),
        min_size=4,
        max_size=10,
    ),
    cut=st.integers(0, 4),
)
def test_merge_all_is_independent_of_row_split_between_tables(spark, rows, cut):
    chart = build_gender_chart(spark, rows[:cut], rows[cut:], "all").collect()
    assert_rows_equal(chart, build_gender_chart(spark, rows, [], "all"))
    total = lifetime_totals(
        [make_gender_facts(spark, rows[:cut]), make_gender_facts(spark, rows[cut:])],
        "all",
    )
    assert sum(row.borrowers for row in chart) == total.first().borrowers


def test_batched_charts_match_individually_built_charts(spark, awkward_data):
    facts = Warehouse(spark, awkward_data).facts()
    individual_charts = union_tables(
        [charts_for_scope(facts, 2023, [dim]) for dim in LIVE_CHARTS]
    )
    assert_rows_equal(charts_for_scope(facts, 2023), individual_charts)


def test_unknown_modes_raise_value_error():
    with pytest.raises(ValueError, match="mode"):
        refresh_charts(None, [], "all", mode="replace")
    with pytest.raises(ValueError, match="merge"):
        union_partials([], merge="some")


STALE_CHART_ROWS = [
    ("gender", "F", "all", -1, -1, -1),
    ("gender", "retired", "all", -1, -1, -1),
    ("gender", "F", "2023", -1, -1, -1),
]
FRESH_F = ("gender", "F", "all", 3, 100, 75)
FRESH_M = ("gender", "M", "all", 1, 100, 25)
