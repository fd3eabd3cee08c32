"""Test cell change tracking across snapshots: shuffle volume and edge-case aggregation."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from lendlens.plans.feed import extract_valid_facts
from lendlens.plans.snapshots import cell_changes, cell_versions, latest_cells
from lendlens.tables import FEED_RECORDS, MEASURES
from tests.builders import record
from tests.compare import assert_rows_equal
from tests.test_plan_shapes import get_executed_plan

FIRST, SECOND, THIRD = (date(2023, 1, day) for day in (10, 11, 15))

SKEWED_RECORD_COUNT = 20_000


@pytest.fixture
def snapshots_of(warehouse_of):
    return lambda records: extract_valid_facts(
        warehouse_of(feed_records=records).read(FEED_RECORDS)
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows each shuffle wrote, last shuffle first."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
    return counts


def make_stable_records() -> list[dict]:
    return [
        record(day, linkage=f"Fund {n}") for day in (FIRST, SECOND) for n in range(50)
    ]


def make_skewed_records() -> list[dict]:
    hot_key_records = [
        record(day, linkage=None) for day in (FIRST, SECOND)
    ] * SKEWED_RECORD_COUNT
    return make_stable_records() + hot_key_records


def make_edge_case_records() -> list[dict]:
    """Build records with duplicates, null and empty labels, null measures and null dates."""
    null_date = {"cutoff_date": None}
    return [
        *[record(FIRST, linkage="twice")] * 2,
        record(SECOND, linkage="twice", borrowers=2, disbursed=None),
        record(SECOND, linkage="twice", borrowers=None, disbursed=200),
        record(THIRD, linkage="twice", borrowers=-3),
        *(
            record(day, linkage=None, borrowers=None, disbursed=None)
            for day in (FIRST, THIRD) * 2
        ),
        record(FIRST, linkage=""),
        # The malformed count is synthetic test data.
        record(THIRD, linkage="", borrowers="none"),
        *[record(linkage="") | null_date] * 2,
        *[record(linkage="undated") | null_date] * 3,
    ]


@pytest.mark.parametrize("summed", [False, True])
def test_latest_cells_uses_one_shuffle(snapshots_of, summed):
    assert get_shuffle_row_counts(
        latest_cells(snapshots_of(make_stable_records()), summed)
    ) == [100]


def test_latest_cells_preaggregates_skewed_cell_to_one_row_per_date(snapshots_of):
    cells = latest_cells(snapshots_of(make_skewed_records()))
    assert get_shuffle_row_counts(cells) == [100 + 2, 2]
    skewed_cell = cells.filter("linkage IS NULL").select("cutoff_date", *MEASURES)
    assert_rows_equal(
        skewed_cell, [(SECOND, SKEWED_RECORD_COUNT, 100 * SKEWED_RECORD_COUNT)]
    )


def test_latest_cells_handles_edge_cases(snapshots_of):
    cells = latest_cells(snapshots_of(make_edge_case_records()))
    assert cells.dtypes[-2:] == [
        ("borrowers", "bigint"),
        ("disbursed", "decimal(30,2)"),
    ]
    assert_rows_equal(
        cells.select("linkage", "cutoff_date", *MEASURES),
        [
            ("twice", THIRD, -3, 100),
            (None, THIRD, None, None),
            ("", FIRST, 1, 100),
            ("undated", None, 3, 300),
        ],
    )
    assert_rows_equal(latest_cells(snapshots_of([])), [])


@pytest.mark.parametrize("follow", [cell_versions, cell_changes])
def test_cell_versions_and_changes_use_one_shuffle_and_one_sort(snapshots_of, follow):
    result = follow(snapshots_of([*make_stable_records(), record(THIRD)]))
    assert get_shuffle_row_counts(result) == [101]
    assert get_executed_plan(result).count("\nSort ") == 1


def test_cell_versions_preaggregates_skewed_cell_to_one_row_per_date(snapshots_of):
    versions = cell_versions(snapshots_of(make_skewed_records()))
    assert get_shuffle_row_counts(versions) == [100 + 2, 2]
    skewed_cell = versions.filter("linkage IS NULL").select(
        "valid_from", "valid_to", *MEASURES
    )
    assert_rows_equal(
        skewed_cell, [(FIRST, None, SKEWED_RECORD_COUNT, 100 * SKEWED_RECORD_COUNT)]
    )


def test_cell_versions_handles_edge_cases(snapshots_of):
    versions = cell_versions(snapshots_of(make_edge_case_records()))
    assert versions.dtypes[-2:] == [
        ("borrowers", "bigint"),
        ("disbursed", "decimal(30,2)"),
    ]
    assert_rows_equal(
        versions.select("linkage", "valid_from", "valid_to", *MEASURES),
        [
            ("twice", FIRST, THIRD, 2, 200),
            ("twice", THIRD, None, -3, 100),
            (None, FIRST, SECOND, None, None),
            (None, THIRD, None, None, None),
            ("", FIRST, SECOND, 1, 100),
        ],
    )
    assert_rows_equal(cell_versions(snapshots_of([])), [])
