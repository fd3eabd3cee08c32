from datetime import date, datetime

import pytest
from lendlens.period import RUN_DATE
from lendlens.plans.headline import compute_target_progress, refresh_targets
from lendlens.tables import TARGETS
from tests.builders import fact
from tests.compare import assert_rows_equal


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(
        facts_history=[
            fact(borrowers=2),
            fact(loan_year=2022, borrowers=5, province="South"),
        ],
        facts_current=[fact(borrowers=10), fact(province=None)],
        outstanding=[("Union", "Lender", "North", 1, 2, 3, 4)] * 2,
        coordinates=[("North", 2.0, 0.0), ("North", 1.0, None), ("North", 1.0, 9.0)],
        targets=[("borrowers", -1, 26), ("disbursed", -1, 200)],
        dashboard_summary=[(*[-1] * 6, datetime(2000, 1, 1))],
        province_map=[("South", -1, -1, 5.0, 5.0), ("Retired", -1, -1, 6.0, 6.0)],
    )


@pytest.mark.parametrize(
    "as_of, include_current, achieved",
    [(RUN_DATE, False, 2), (RUN_DATE, True, 13), (date(2024, 1, 1), False, None)],
)
def test_refresh_targets_sums_borrowers_for_as_of_year(
    warehouse, as_of, include_current, achieved
):
    targets = refresh_targets(
        warehouse.read(TARGETS), warehouse.facts(), as_of, include_current
    )
    assert_rows_equal(targets, [("borrowers", achieved, 26), ("disbursed", -1, 200)])


def test_target_projection_handles_leap_years(warehouse_of):
    warehouse = warehouse_of(
        facts_current=[fact(loan_year=2024, borrowers=61)],
        targets=[("borrowers", 0, 50)],
    )
    progress = compute_target_progress(
        warehouse.read(TARGETS), warehouse.facts(), date(2024, 3, 1)
    )
    assert_rows_equal(progress, [("borrowers", 50, 61, 0, 122.0, 366.0)])
