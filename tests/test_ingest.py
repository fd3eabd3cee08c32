"""Test ingestion of the current facts. The error messages and malformed records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from lendlens.jobs.drills import FailingWarehouse, InjectedFailure
from lendlens.jobs.ingest import (
    QUARANTINE,
    ingest_snapshot,
    load_with_quarantine,
    merge_snapshot,
    reload_closed_years,
)
from lendlens.period import LAST_MONTH_END, RUN_DATE
from lendlens.plans.feed import snapshot_read
from lendlens.sources.landing import (
    LANDING,
    InvalidDeliveryError,
    land_responses,
    read_landed_responses,
    read_response_files,
)
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import FACTS_CURRENT, FACTS_HISTORY, FEED_RECORDS, FEED_RESPONSES
from tests.builders import fact, feed_fields, make_df, record, response
from tests.compare import assert_rows_equal

EXISTING_FACTS = [fact(loan_year=2019), fact(loan_year=None)]


@pytest.fixture
def landed(spark, warehouse_of):
    def make_warehouse(*responses):
        warehouse = warehouse_of(facts_current=EXISTING_FACTS)
        land_responses(warehouse, make_df(spark, responses, FEED_RESPONSES.schema))
        return warehouse

    return make_warehouse


def test_valid_fetch_overwrites_all_years_and_is_idempotent(spark, landed):
    warehouse = landed(
        response([feed_fields(), feed_fields()]),
        response([]),
        response([feed_fields(district="Ma'rang")]),
        response("down", LAST_MONTH_END),
        response([feed_fields(loan_year=2022)], request_year=2022),
    )
    expected = make_df(spark, [fact(), fact(), fact(district="Ma'rang")])
    for _ in range(2):
        assert ingest_snapshot(warehouse, RUN_DATE).outcome == "loaded"
        assert_rows_equal(warehouse.read(FACTS_CURRENT), expected)


@pytest.mark.parametrize(
    "bodies, outcome",
    [
        ([[feed_fields()], "service down"], "failed_fetch"),
        ([[feed_fields(borrowers="n/a")], None], "failed_fetch"),
        (['{"error":1}'], "failed_fetch"),
        ([[feed_fields(), feed_fields(disbursed="4.5E6")]], "bad_records"),
        ([[{"error": 1}]], "bad_records"),
        ([[]], "empty"),
        ([], "empty"),
    ],
)
def test_invalid_fetch_writes_nothing_and_logs_reason(
    spark, landed, caplog, bodies, outcome
):
    warehouse = landed(*map(response, bodies))
    assert ingest_snapshot(warehouse, RUN_DATE).outcome == outcome
    assert outcome in caplog.text
    assert not warehouse.root.exists(FACTS_CURRENT.name)
    assert_rows_equal(warehouse.read(FACTS_CURRENT), make_df(spark, EXISTING_FACTS))


def test_empty_snapshot_is_loaded_with_allow_empty(landed):
    warehouse = landed(response([]))
    assert ingest_snapshot(warehouse, RUN_DATE, allow_empty=True).outcome == "loaded"
    assert warehouse.facts().current.count() == 0


def test_snapshot_read_prunes_to_run_date_partition(landed):
    warehouse = landed(
        response([]), response([], LAST_MONTH_END), response([], request_year=2022)
    )
    files = snapshot_read(warehouse, RUN_DATE).inputFiles()
    assert files and all(
        "/cutoff_date=2023-05-05/request_year=2023/" in name for name in files
    )


def test_redelivered_response_files_are_not_duplicated(spark, warehouse_of, tmp_path):
    warehouse, day = warehouse_of(), date(2024, 1, 2)
    for part in range(2):
        (tmp_path / f"part{part}.json").write_text(
            json.dumps([feed_fields()], indent=1)
        )
        land_responses(warehouse, read_response_files(spark, str(tmp_path), day))
    assert read_landed_responses(warehouse).count() == 2
    assert ingest_snapshot(warehouse, day).records == 2


def test_delivery_from_new_directory_replaces_previous_delivery(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    valid_body = json.dumps([feed_fields(borrowers=7)])
    for attempt, body in enumerate(["service down", valid_body, valid_body]):
        delivery_dir = tmp_path / str(attempt)
        delivery_dir.mkdir()
        (delivery_dir / "part.json").write_text(body)
        land_responses(
            warehouse, read_response_files(spark, str(delivery_dir), RUN_DATE)
        )
    assert ingest_snapshot(warehouse, RUN_DATE).outcome == "loaded"
    assert_rows_equal(warehouse.read(FACTS_CURRENT).select("borrowers"), [(7,)])
    with pytest.raises(InvalidDeliveryError, match="one name"):
        read_response_files(spark, f"{tmp_path}/*", RUN_DATE)


def test_partially_landed_fetch_is_not_ingested(spark, warehouse_of, monkeypatch):
    def fail_publish(*args):
        raise InjectedFailure

    warehouse = warehouse_of(facts_current=EXISTING_FACTS)
    responses = make_df(
        spark, [response([feed_fields()]) for _ in range(20)], FEED_RESPONSES.schema
    )
    with pytest.raises(InjectedFailure):
        land_responses(FailingWarehouse(warehouse, LANDING), responses)
    with pytest.raises(InjectedFailure), monkeypatch.context() as patch:
        patch.setattr(warehouse, "_publish", fail_publish)
        land_responses(warehouse, responses.limit(10))
    assert ingest_snapshot(warehouse, RUN_DATE).outcome == "empty"
    land_responses(warehouse, responses)
    assert ingest_snapshot(warehouse, RUN_DATE).records == 20


def test_closed_year_reload_uses_latest_valid_fetch_and_ignores_other_years(
    spark, landed, caplog
):
    def make_response(day: int, year: int, *records: dict) -> dict:
        return response(
            [feed_fields(**fields) for fields in records],
            date(2023, 5, day),
            request_year=year,
        )

    warehouse = landed(
        make_response(1, 2022, {"loan_year": 2022, "borrowers": 10}),
        make_response(
            2, 2022, {"loan_year": 2022, "borrowers": 20}, {"loan_year": 2020}
        ),
        make_response(3, 2022, {"loan_year": 2022, "borrowers": "n/a"}),
        make_response(3, 2021, {"loan_year": 2020}),
        make_response(3, 2023, {"borrowers": 30}),
    )
    years = [2020, 2021, 2022, 2022, 2023, None]
    warehouse.replace(
        FACTS_HISTORY, make_df(spark, [fact(loan_year=year) for year in years])
    )
    with pytest.raises(InjectedFailure):
        reload_closed_years(FailingWarehouse(warehouse, FACTS_HISTORY), RUN_DATE)
    assert warehouse.read(FACTS_HISTORY).count() == 6 and "bad_records" in caplog.text
    for _ in range(2):
        reload_closed_years(warehouse, RUN_DATE)
        history = warehouse.read(FACTS_HISTORY).select("loan_year", "borrowers")
        assert_rows_equal(
            history, [(2020, 1), (2021, 1), (2022, 20), (2023, 1), (None, 1)]
        )


def test_rows_from_failed_load_are_not_committed(spark, landed):
    warehouse = landed(response([feed_fields(borrowers=n) for n in range(40)]))
    with pytest.raises(InjectedFailure) as exc_info:
        ingest_snapshot(FailingWarehouse(warehouse, FACTS_CURRENT), RUN_DATE)
    (orphaned_load,) = warehouse.unused_loads()
    assert "stopped while writing" in str(exc_info.value.__cause__)
    assert not Path(orphaned_load, "_SUCCESS").exists()
    assert_rows_equal(warehouse.read(FACTS_CURRENT), make_df(spark, EXISTING_FACTS))

    restarted = Warehouse(spark, warehouse.root.location)
    ingest_snapshot(restarted, RUN_DATE)
    assert_rows_equal(
        restarted.read(FACTS_CURRENT).select("borrowers"), spark.range(40)
    )


def test_quarantine_preserves_raw_fields_and_earlier_dates_without_duplicates(
    spark, warehouse_of
):
    records = [
        record(LAST_MONTH_END, loan_month="Apr"),
        record(),
        record(borrowers="12,5"),
    ]
    warehouse = warehouse_of(feed_records=records, facts_current=EXISTING_FACTS)
    for day in (LAST_MONTH_END, None, None):
        load_with_quarantine(warehouse, day)
    assert_rows_equal(warehouse.facts().current, make_df(spark, [fact()]))
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("cutoff_date", "reason", "bulan", "debitur"),
        [(LAST_MONTH_END, "bulan", "Apr", "1"), (RUN_DATE, "debitur", "1", "12,5")],
    )


def test_snapshot_without_valid_records_truncates_facts_only_with_allow_empty(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        feed_records=[record(borrowers="n/a")], facts_current=EXISTING_FACTS
    )
    assert not load_with_quarantine(warehouse)
    assert warehouse.read(QUARANTINE).count() == 1
    assert_rows_equal(warehouse.facts().current, make_df(spark, EXISTING_FACTS))
    assert load_with_quarantine(warehouse, allow_empty=True)
    assert_rows_equal(warehouse.facts().current, [])


def test_repeated_snapshot_merge_leaves_measures_unchanged(warehouse_of):
    warehouse = warehouse_of(
        facts_current=[
            fact(gender="F"),
            fact(gender="F"),
            fact(gender=None),
            fact(gender=""),
        ],
        feed_records=[
            record(gender=None, borrowers=None),
            record(gender="M"),
            record(gender=""),
        ],
    )

    def merge_and_read():
        merge_snapshot(warehouse, warehouse.read(FEED_RECORDS))
        return warehouse.read(FACTS_CURRENT).select("gender", "borrowers", "action")

    expected = [
        ("F", 2, "kept"),
        (None, None, "updated"),
        ("M", 1, "inserted"),
        ("", 1, "unchanged"),
    ]
    assert_rows_equal(merge_and_read(), expected)
    assert_rows_equal(merge_and_read().drop("action"), [row[:2] for row in expected])
