import pytest
from pyspark.sql import functions as F

from lendlens.jobs.drills import FailingWarehouse, InjectedFailure
from lendlens.jobs.maintenance import (
    LABEL_CORRECTIONS,
    TotalsMismatchError,
    archive_year,
    compact_history,
    standardize_labels,
)
from lendlens.operators.labels import relabel, spelling_corrections
from lendlens.operators.totals import counted_totals
from lendlens.plans.charts import charts_for_every_scope, overlap_free_charts
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import FACTS_CURRENT, FACTS_HISTORY, MONTH_KEY
from tests.builders import fact, make_df, settings_changed
from tests.compare import assert_rows_equal

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_archive_year_loses_no_rows_on_failure_between_writes(spark, warehouse_of):
    closed_year_rows = [fact(borrowers=5)] * 2
    history_rows = [fact(loan_year=2022), fact(loan_year=None)]
    late_rows = [fact(loan_year=None, borrowers=9)]
    warehouse = warehouse_of(
        facts_history=[*history_rows, fact()],
        facts_current=closed_year_rows + late_rows,
    )

    with pytest.raises(InjectedFailure):
        archive_year(FailingWarehouse(warehouse, FACTS_CURRENT), 2023)
    assert_rows_equal(
        warehouse.facts().history, make_df(spark, history_rows + closed_year_rows)
    )
    assert_rows_equal(
        warehouse.facts().current, make_df(spark, closed_year_rows + late_rows)
    )

    for expect_archived in (True, False):
        assert archive_year(warehouse, 2023) is expect_archived
        assert_rows_equal(
            warehouse.facts().history, make_df(spark, history_rows + closed_year_rows)
        )
        assert_rows_equal(warehouse.facts().current, make_df(spark, late_rows))
    assert warehouse.partitions(FACTS_HISTORY) == ["2023"]


def test_compaction_preserves_chart_results(spark, awkward_data):
    warehouse = Warehouse(spark, awkward_data).sandbox()
    before = warehouse.facts()
    compact_history(warehouse)
    assert warehouse.facts().history.count() < before.history.count()
    assert_rows_equal(
        charts_for_every_scope(warehouse.facts()), charts_for_every_scope(before)
    )


def test_compaction_is_not_committed_on_totals_mismatch(warehouse_of, monkeypatch):
    warehouse = warehouse_of(facts_history=[fact(), fact(loan_year=None)])
    original_write = warehouse.write_load
    monkeypatch.setattr(
        warehouse, "write_load", lambda table, df: original_write(table, df.dropna())
    )
    with pytest.raises(TotalsMismatchError):
        compact_history(warehouse)
    assert warehouse.version(FACTS_HISTORY).number == 0


def test_archive_year_succeeds_after_compaction(warehouse_of):
    warehouse = warehouse_of(
        facts_history=[fact(loan_year=2022)] * 2, facts_current=[fact()]
    )
    compact_history(warehouse)
    archive_year(warehouse, 2023)
    history_df = warehouse.facts().history
    assert_rows_equal(
        history_df.select("loan_year", "disbursed"), [(2022, 200), (2023, 100)]
    )


def test_standardize_labels_preserves_totals_and_is_idempotent(spark, awkward_data):
    warehouse = Warehouse(spark, awkward_data).sandbox()
    before = warehouse.facts()
    standardize_labels(warehouse)
    for old_df, new_df in zip(before, warehouse.facts()):
        assert_rows_equal(
            counted_totals(new_df, MONTH_KEY), counted_totals(old_df, MONTH_KEY)
        )
    genders_df = warehouse.all_facts().select("gender").distinct()
    assert_rows_equal(genders_df, [("F",), ("M",), (" ",), ("",), (None,)])

    standardize_labels(warehouse)
    assert warehouse.read(LABEL_CORRECTIONS).count() == 0


def test_standardize_labels_writes_without_sort_regardless_of_session_config(
    spark, warehouse_of, monkeypatch
):
    rows = [
        fact(loan_year=year, gender=gender) for year in (2022, 2023) for gender in "FFf"
    ]
    warehouse = warehouse_of(facts_history=rows, facts_current=rows)
    plans = {}
    original_write = warehouse.write_load

    def write_and_capture_plan(table, df):
        folders = original_write(table, df)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        plans[table] = executions.last().physicalPlanDescription()
        return folders

    monkeypatch.setattr(warehouse, "write_load", write_and_capture_plan)
    with settings_changed(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        standardize_labels(warehouse)
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    for table in (FACTS_HISTORY, FACTS_CURRENT):
        assert "WriteFiles" in plans[table] and "Sort " not in plans[table]


@pytest.mark.parametrize(
    "years", [(2022, 2023), range(1990, 2030)], ids=["few", "many"]
)
def test_standardize_labels_preserves_edge_case_rows_and_partitions(
    spark, warehouse_of, years
):
    def make_rows(spelling: str) -> list[dict]:
        labels = ("F", "F", spelling, None, "", " ")
        rows = [
            fact(loan_year=year, gender=label)
            for label in labels
            for year in (None, *years)
        ]
        return rows + [dict.fromkeys(fact())] * 2

    warehouse = warehouse_of(facts_history=make_rows("f "))
    with settings_changed(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        standardize_labels(warehouse)
    assert_rows_equal(warehouse.facts().history, make_df(spark, make_rows("F")))
    assert_rows_equal(warehouse.facts().current, [])
    assert len(warehouse.partitions(FACTS_HISTORY)) == len(years) + 1


def test_relabel_gives_same_result_with_and_without_broadcast(spark):
    facts_df = make_df(
        spark, [fact(linkage=name) for name in ("A  b", "a b", "a b", "c", None)]
    )
    corrections_df = materialize(spelling_corrections(facts_df, ["linkage"]))
    corrected_df = relabel(corrections_df, broadcast_bytes=0)(facts_df)
    assert_rows_equal(
        corrected_df.groupBy("linkage").agg(F.count("*")),
        [("a b", 3), ("c", 1), (None, 1)],
    )
    assert_rows_equal(corrected_df, relabel(corrections_df)(facts_df))


def test_overlap_free_charts_count_shared_rows_once_before_and_after_archiving(
    warehouse_of,
):
    shared_rows = [
        fact(loan_year=2032, borrowers=1000),
        fact(loan_year=None, borrowers=10_000),
    ]
    warehouse = warehouse_of(
        facts_history=[
            fact(borrowers=7),
            fact(loan_year=2022),
            *shared_rows,
            shared_rows[0],
        ],
        facts_current=[
            fact(borrowers=20),
            fact(loan_year=2022, borrowers=300),
            *shared_rows,
            shared_rows[1],
        ],
    )

    def get_borrower_count() -> int:
        return (
            overlap_free_charts(warehouse.spark, warehouse.root.location)
            .first()
            .borrowers
        )

    assert get_borrower_count() == 22_321
    archive_year(warehouse, 2023)
    assert get_borrower_count() == 22_321
