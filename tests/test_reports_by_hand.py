"""Test reports against hand-calculated results on small inputs: ties, nulls and boundaries."""

from datetime import date

from lendlens.reports import borrowers, geography, linkages
from tests.builders import fact
from tests.compare import assert_rows_equal


def test_rollup_distinguishes_null_year_from_total_and_avoids_division_by_zero(
    query_on,
):
    rows = [
        fact(borrowers=3),
        fact(linkage=None, borrowers=-3),
        fact(loan_year=None, borrowers=4),
    ]
    assert_rows_equal(
        query_on(geography.geography_rollup, facts_current=rows),
        [
            (0, None, None, None, None, 4, 300, None),
            (1, 2023, None, None, None, 0, 200, 0.0),
            (2, 2023, "North", None, None, 0, 200, None),
            (3, 2023, "North", "Hill", None, 0, 200, None),
            (4, 2023, "North", "Hill", "Union", 3, 100, None),
            (4, 2023, "North", "Hill", "", -3, 100, None),
            (1, None, None, None, None, 4, 100, 1.0),
            (2, None, "North", None, None, 4, 100, 1.0),
            (3, None, "North", "Hill", None, 4, 100, 1.0),
            (4, None, "North", "Hill", "Union", 4, 100, 1.0),
        ],
    )


def test_top_districts_breaks_ties_by_code_point_and_computes_share_before_limit(
    query_on,
):
    amounts = {
        "top": 500,
        "é": 100,
        "b": 100,
        "a": 100,
        "Z": 100,
        "z": 100,
        "nil": None,
        "": 900,
    }
    rows = [fact(district=name, disbursed=amount) for name, amount in amounts.items()]
    result_df = query_on(geography.top_districts, facts_history=rows)
    assert_rows_equal(
        result_df.select("place", "district", "province_share"),
        [(1, "top", 0.5), (2, "Z", 0.1), (3, "a", 0.1), (4, "b", 0.1), (5, "z", 0.1)],
    )


def test_monthly_trend_computes_year_to_date_and_rolling_twelve_month_totals(query_on):
    amounts = {
        (2017, 1): 100,
        (2017, 12): 10,
        (2018, 1): 150,
        (2018, 13): 7,
        (2023, 5): 7,
    }
    rows = [
        fact(loan_year=y, loan_month=m, disbursed=d) for (y, m), d in amounts.items()
    ]
    trend = {
        r[1:3]: r[4:]
        for r in query_on(geography.monthly_trend, facts_history=rows).collect()
    }
    assert len(trend) == 76
    assert trend[2017, 12] == (10, 2, 110, 110, None)
    assert trend[2018, 1] == (150, 1, 150, 160, 0.5)
    assert trend[2018, 2] == (0, 1, 150, 160, None)
    assert trend[2018, 12] == (0, 1, 150, 150, -1.0)


def test_anomaly_requires_six_months_and_over_five_median_absolute_deviations(query_on):
    districts = {
        "beyond": [10, 20, 30, 40, 50, 125],
        "at the limit": [10, 20, 30, 40, 50, 110],
        "five months": [10, 20, 30, 40, 999, None],
        "no spread": [10, 10, 10, 10, 10, 999],
    }
    rows = [
        fact(district=name, loan_month=month, disbursed=amount)
        for name, amounts in districts.items()
        for month, amount in enumerate(amounts, 1)
    ]
    expected = [("North", "beyond", 2023, 6, 125, 35.0, 15.0, 6.0)]
    assert_rows_equal(
        query_on(geography.monthly_anomalies, facts_history=rows), expected
    )


def test_tied_linkages_share_rank_and_previous_rank_is_null_after_missing_year(
    query_on,
):
    rows = [
        fact(linkage="A", disbursed=40),
        fact(linkage="B", disbursed=40, district=None),
        fact(linkage="C", disbursed=20),
        fact(linkage="C", disbursed=None, loan_year=2022),
        fact(linkage="A", disbursed=5, loan_year=2021),
    ]
    assert_rows_equal(
        query_on(linkages.linkage_ranking, facts_history=rows),
        [
            (2023, "A", 1, 40, 1, 1, None, 0.8),
            (2023, "B", 1, 40, 0, 1, None, 0.8),
            (2023, "C", 1, 20, 1, 3, 1, 1.0),
            (2022, "C", 1, 0, 1, 1, None, None),
            (2021, "A", 1, 5, 1, 1, None, 1.0),
        ],
    )


def test_concentration_ignores_reversals_and_breaks_ties_by_name(query_on):
    amounts = [("b", 40), ("a", 40), ("c", 20), ("a", -30), ("", 500), ("d", 0)]
    rows = [fact(linkage=name, disbursed=amount) for name, amount in amounts]
    expected = [(2023, "North", "Hill", 100, 3, 0.36, "a", 0.4)]
    assert_rows_equal(
        query_on(linkages.linkage_concentration, facts_history=rows), expected
    )


def test_balances_join_to_facts_without_fan_out(query_on):
    balances = [("Union", "Lender", "North", 1, 25, 40, 10)] * 2 + [
        (None, "", None, 2, None, 0, 5)
    ]
    rows = [fact(), fact(), fact(linkage="Closed")]
    assert_rows_equal(
        query_on(
            linkages.outstanding_by_linkage, facts_history=rows, outstanding=balances
        ),
        [
            ("Union", "North", "both", 2, 200, 2, 50, 80, 20, 0.25, 0.75),
            ("Closed", "North", "facts", 1, 100, *[None] * 6),
            ("", "", "outstanding", None, None, 2, None, 0, 5, None, None),
        ],
    )


def test_cohort_retention_includes_inactive_years_and_reactivated_linkages(query_on):
    activity = [
        ("A", 2021, 1),
        ("B", 2021, 2),
        ("A", 2023, 4),
        ("B", 2022, 0),
        ("B", 2016, 9),
    ]
    rows = [
        fact(linkage=name, loan_year=year, borrowers=n) for name, year, n in activity
    ]
    assert_rows_equal(
        query_on(linkages.linkage_cohort_retention, facts_history=rows).drop(
            "cohort_year"
        ),
        [(2021, 2, 2, 1.0, 3, 200), (2022, 2, 0, 0.0, 0, 0), (2023, 2, 1, 0.5, 4, 100)],
    )


def test_reporting_gaps_span_at_least_three_months_and_can_cross_years(query_on):
    rows = [
        fact(loan_year=2022, loan_month=month, borrowers=None)
        for month in (4, 4, 7, 11, 13)
    ]
    assert_rows_equal(
        query_on(linkages.reporting_gaps, facts_history=rows),
        [
            ("Union", date(2022, 8, 1), date(2022, 10, 1), 3, True),
            ("Union", date(2022, 12, 1), date(2023, 4, 1), 5, False),
        ],
    )


def test_chart_shares_use_largest_remainder_rounding_and_break_ties_by_label(query_on):
    borrower_counts = {None: 1, "F": 1, "M": 4, "X": 1, "none": 0}
    rows = [
        fact(gender=label, borrowers=count) for label, count in borrower_counts.items()
    ]
    shares_df = query_on(linkages.chart_shares_to_hundred, facts_history=rows)
    genders_df = shares_df.filter("chart_type = 'gender'").select("label", "share_pct")
    assert_rows_equal(genders_df, [("", 15), ("F", 14), ("M", 57), ("X", 14)])


def test_cube_distinguishes_null_year_from_unused_filter(query_on):
    rows = [
        fact(gender=None, borrowers=None),
        fact(gender="", loan_year=None, borrowers=2),
    ]
    cube = query_on(borrowers.demographic_cube, facts_history=rows).collect()
    assert len(cube) == 32 * 1 + 32 * 2
    assert_rows_equal(
        [
            (*row[:3], *row[-3:])
            for row in cube
            if row.filters_used in ("010000", "100000")
        ],
        [
            ("010000", None, "", 2, 2, 200),
            ("100000", 2023, None, 1, None, 100),
            ("100000", None, None, 1, 2, 100),
        ],
    )


def test_loan_size_quantiles_use_inclusive_borrower_share_threshold(query_on):
    borrowers_by_size = {10: 1, 20: 4, 30: 3, 40: 2, 50: 0}
    rows = [
        fact(gender=None, borrowers=n, disbursed=n * size)
        for size, n in borrowers_by_size.items()
    ]
    expected = [(2023, "group", "", 10, 26.0, 10.0, 20.0, 40.0)]
    assert_rows_equal(
        query_on(borrowers.loan_size_quantiles, facts_history=rows), expected
    )


def test_profile_is_frequent_at_exactly_one_percent_support(query_on):
    profile_counts = [
        ("F", "group", 2),
        ("F", "", 48),
        ("M", None, 1),
        (None, None, 149),
    ]
    rows = [
        {"gender": gender, "scheme": scheme, "borrowers": n}
        for gender, scheme, n in profile_counts
    ]
    assert_rows_equal(
        query_on(borrowers.frequent_borrower_profiles, facts_history=rows),
        [
            ("gender=F", 1, 50, 0.25, 1.0),
            ("scheme=group", 1, 2, 0.01, 1.0),
            ("gender=F|scheme=group", 2, 2, 0.01, 4.0),
        ],
    )
