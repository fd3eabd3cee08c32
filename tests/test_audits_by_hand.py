"""Test each audit on a few rows against hand-computed results. The data errors are synthetic."""

from lendlens.audits import dashboard, facts, feed
from lendlens.period import LAST_MONTH_END, RUN_DATE
from lendlens.tables import FACT_COLUMNS
from tests.builders import fact, record
from tests.compare import assert_rows_equal


def test_feed_validation_counts_each_bad_record_once_and_accepts_edge_values(query_on):
    records = [
        record(loan_year=2**31, disbursed="1.234"),
        record(borrowers="7.0"),
        record(**dict.fromkeys(FACT_COLUMNS)),
        record(
            LAST_MONTH_END,
            loan_year=2**31 - 1,
            loan_month=" 013 ",
            borrowers=-1,
            disbursed="",
        ),
    ]
    assert_rows_equal(
        query_on(feed.feed_validation_report, feed_records=records),
        [
            (RUN_DATE, 3, 1, 1, 0, 1, 1, 3, False),
            (LAST_MONTH_END, 1, 0, 0, 0, 0, 0, 0, True),
        ],
    )


def test_history_overlap_uses_minimum_duplicate_count(query_on):
    shared_row = fact(loan_month=None, gender=None, borrowers=5)
    history = [shared_row] * 3 + [fact(borrowers=None), fact(loan_month=2)]
    current = [shared_row] * 2 + [shared_row | {"gender": ""}, fact()]
    assert_rows_equal(
        query_on(
            facts.history_overlap_audit, facts_history=history, facts_current=current
        ),
        [(2023, None, 3, 3, 15, 15, 2, 10, 200), (2023, 1, 1, 1, 0, 1, 0, 0, 0)],
    )


def test_fact_profile_counts_code_points_and_excludes_null_from_mode(query_on):
    labels = [None, None, None, "b", "b", "a", "a", "", "  ", "😀😀😀"]
    rows = [fact(gender=label, scheme=None) for label in labels]
    profile = {
        r[1]: r[2:] for r in query_on(facts.fact_profile, facts_current=rows).collect()
    }
    assert len(profile) == 12
    assert profile["gender"] == (10, 3, 2, 5, 3, "a", 2)
    assert profile["scheme"] == (10, 10, 0, 0, None, None, None)


def test_hierarchy_conflicts_break_ties_by_name_and_omit_invalid_months_from_range(
    query_on,
):
    months = [
        ("North", 2),
        ("North", 11),
        ("East", 13),
        ("East", None),
        ("", 1),
        (None, 1),
    ]
    rows = [fact(province=name, loan_month=month) for name, month in months]
    assert_rows_equal(
        query_on(facts.hierarchy_conflicts, facts_history=rows),
        [
            ("district", "Hill", "East", 2, None, None, True),
            ("district", "Hill", "North", 2, 202302, 202311, False),
        ],
    )


def test_unit_error_audit_groups_null_and_empty_bands_together(query_on):
    loans = [
        (None, 1),
        ("", 1),
        (None, 10**6),
        ("large", 10**6),
        ("large", 0),
        ("large", -1),
    ]
    rows = [fact(financing_band=band, disbursed=amount) for band, amount in loans]
    outliers = query_on(facts.unit_error_audit, facts_history=rows)
    assert_rows_equal(
        [row[-5:] for row in outliers.collect()], [(None, 1, 10**6, 100.0, 10_000.0)]
    )


def test_chart_drift_assigns_status_to_stored_and_missing_rows(query_on):
    charts = [
        ("gender", "F", "all", 1, 100),
        ("gender", "F", "all", 2, 200),
        ("gender", "", "all", None, 100),
        ("gender", "X", "all", None, None),
        ("gender", "M", "2023", 1, 100),
    ]
    history = [fact(), fact(gender="M"), fact(gender=None, borrowers=None)]
    tables = {"charts": charts, "facts_history": history, "facts_current": [fact()]}
    drift = query_on(dashboard.chart_drift_audit, **tables).filter(
        "chart_type = 'gender'"
    )
    assert_rows_equal(
        drift.drop("chart_type"),
        [
            ("F", "current", 1, 100, 1, 100),
            ("F", "stale", 2, 200, 1, 100),
            ("", "current", None, 100, None, 100),
            ("X", "orphan", None, None, None, None),
            ("M", "missing", None, None, 1, 100),
        ],
    )


def test_map_drift_assigns_status_to_every_province_in_map_or_facts(query_on):
    map_rows = [("North", 1, 99), ("", 2, 200), ("Gone", None, None)]
    rows = [fact(province=name) for name in ("North", "north", None, "")]
    assert_rows_equal(
        query_on(dashboard.map_drift_audit, province_map=map_rows, facts_history=rows),
        [
            ("North", "stale", 1, 99, 1, 100),
            ("north", "missing", None, None, 1, 100),
            ("", "current", 2, 200, 2, 200),
            ("Gone", "orphan", None, None, None, None),
        ],
    )


def test_subtotal_collapse_matches_equal_subtotals_and_distinguishes_null_from_empty(
    query_on,
):
    history = [
        fact(),
        fact(loan_year=2022),
        fact(gender=None),
        fact(gender="M", borrowers=50),
    ]
    current = [fact(borrowers=2, disbursed=200), fact(gender="")]
    assert_rows_equal(
        query_on(
            dashboard.subtotal_collapse_audit,
            facts_history=history,
            facts_current=current,
        ),
        [("all", "gender", "F", 2, 1, 2, 200, 4, 400)],
    )


def test_coordinate_match_suggests_within_two_edits_and_breaks_ties_alphabetically(
    query_on,
):
    names = ["North", " NORTH\N{NO-BREAK SPACE}", "Sorth", "Sou", "So", "", None]
    coordinates = [("North",), ("South",), ("South",), (None,)]
    rows = [fact(province=name) for name in names]
    result = query_on(
        dashboard.coordinate_match_audit, facts_history=rows, coordinates=coordinates
    )
    assert_rows_equal(
        result.select("province", "row_count", "suggested_name", "distance"),
        [
            (names[1], 1, "North", 0),
            ("Sorth", 1, "North", 1),
            ("Sou", 1, "South", 2),
            ("So", 1, None, None),
        ],
    )
