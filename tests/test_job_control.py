"""Test job busy flags, the nightly pipeline and the CLI."""

import json
from pathlib import Path

import pytest

from lendlens.cli import main
from lendlens.jobs.dispatch import JOBS, dispatch
from lendlens.jobs.drills import (
    FailingWarehouse,
    InjectedFailure,
    run_headline_recovery_drill,
)
from lendlens.jobs.nightly import HISTORY_ROLLUP, run_nightly
from lendlens.period import RUN_DATE, RUN_TIME
from lendlens.tables import (
    CHARTS,
    FACTS_HISTORY,
    FEED_RECORDS,
    JOB_FLAGS,
    OUTSTANDING,
    PROVINCE_MAP,
    SUMMARY,
    TARGETS,
    Table,
)
from tests.builders import fact, feed_fields, record, write_rows
from tests.compare import assert_rows_equal

FLAGS = [("ingest", "0"), ("headline", "0"), ("daily", "1"), ("export", "0")]


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(
        job_flags=FLAGS,
        facts_history=[fact(borrowers=2)],
        facts_current=[fact(borrowers=500)],
        feed_records=[record(borrowers=30)],
        targets=[("borrowers", -1, 9)],
        dashboard_summary=[(None,) * 7],
        charts=[("gender", "F", "all", None, None, None)],
    )


@pytest.fixture
def cli(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root.location])


@pytest.mark.parametrize(
    "job, scope, outcome",
    [
        ("headline", "ALL", "bad_scope"),
        ("export", "all", "unknown"),
        ("charts", "all", "unknown"),
        ("daily", "all", "busy"),
    ],
)
def test_rejected_request_writes_nothing_and_logs_reason(
    warehouse, caplog, job, scope, outcome
):
    files = warehouse.root.glob("*")
    assert dispatch(warehouse, job, scope, RUN_TIME).outcome == outcome
    assert outcome in caplog.text
    assert warehouse.root.glob("*") == files


def test_job_is_busy_only_while_running(warehouse, monkeypatch):
    nested_outcomes = []

    def dispatch_again(*args):
        nested_outcomes.append(dispatch(warehouse, "headline", "all", RUN_TIME).outcome)

    monkeypatch.setitem(JOBS, "headline", dispatch_again)
    assert dispatch(warehouse, "headline", "all", RUN_TIME).outcome == "ran"
    assert nested_outcomes == ["busy"]
    assert_rows_equal(warehouse.read(JOB_FLAGS), FLAGS)


def test_only_one_dispatch_runs_when_two_race_for_idle_flag(warehouse, monkeypatch):
    write_load = warehouse.write_load

    def write_after_concurrent_dispatch(table, df):
        with pytest.raises(InjectedFailure):
            dispatch(FailingWarehouse(warehouse, TARGETS), "headline", "all", RUN_TIME)
        return write_load(table, df)

    monkeypatch.setattr(warehouse, "write_load", write_after_concurrent_dispatch)
    assert dispatch(warehouse, "headline", "all", RUN_TIME).outcome == "busy"


def test_recovered_headline_job_matches_uninterrupted_run(warehouse):
    recovered = warehouse.sandbox()
    baseline = warehouse.sandbox()
    phases = run_headline_recovery_drill(recovered, RUN_TIME)
    incomplete_phases = [
        ("stopped", 2, 0, None),
        ("refused", 2, 0, None),
        ("reset", 0, 0, None),
    ]
    assert_rows_equal(phases, [*incomplete_phases, ("finished", 0, 1, 502)])
    assert [
        recovered.version(table).number for table in (TARGETS, SUMMARY, PROVINCE_MAP)
    ] == [2, 2, 1]

    dispatch(baseline, "headline", "all", RUN_TIME)
    for table in (TARGETS, SUMMARY, PROVINCE_MAP):
        assert_rows_equal(recovered.read(table), baseline.read(table))


def test_restarted_nightly_run_skips_completed_steps(warehouse):
    with pytest.raises(InjectedFailure):
        run_nightly(FailingWarehouse(warehouse, CHARTS), RUN_DATE)
    assert warehouse.read(PROVINCE_MAP).first().borrowers == 32
    assert warehouse.read(TARGETS).first().achieved == 2
    assert warehouse.read(CHARTS).first().borrowers is None

    assert list(run_nightly(warehouse, RUN_DATE)) == ["charts"]
    assert warehouse.read(CHARTS).first().borrowers == 32
    assert list(run_nightly(warehouse, RUN_DATE)) == []


def test_nightly_run_without_snapshot_refreshes_from_existing_facts(warehouse):
    assert run_nightly(warehouse, RUN_DATE.replace(day=6))["ingest"].outcome == "empty"
    assert warehouse.read(CHARTS).first().borrowers == 502


def test_nightly_run_recomputes_rollup_only_after_history_changes(warehouse):
    def run_for_day(day: int) -> tuple[int, int]:
        run_nightly(warehouse, RUN_DATE.replace(day=day))
        return (
            warehouse.version(HISTORY_ROLLUP).number,
            warehouse.read(CHARTS).first().borrowers,
        )

    assert [run_for_day(6), run_for_day(7)] == [(1, 502), (1, 502)]
    history_file = Path(warehouse.root.path("facts_history.parquet"))
    write_rows(
        history_file, FACTS_HISTORY, [fact(borrowers=2), fact(district="Far Valley")]
    )
    assert run_for_day(8) == (2, 503)


def test_cli_end_to_end_from_response_file_to_dashboard(warehouse, cli, tmp_path):
    (tmp_path / "answer.json").write_text(json.dumps([feed_fields(borrowers=7)]))
    assert cli("land", tmp_path, "--run-date", RUN_DATE) == 0
    assert cli("nightly", "--run-date", RUN_DATE) == 0
    assert warehouse.read(SUMMARY).first().total_borrowers == 9

    assert cli("archive-fetch", "--run-date", RUN_DATE) == 0
    assert_rows_equal(
        warehouse.read(FEED_RECORDS).select("cutoff_date", "debitur"), [(RUN_DATE, "7")]
    )


def test_nightly_run_keeps_failing_until_valid_fetch_lands(warehouse, cli, tmp_path):
    assert [cli("nightly", "--run-date", RUN_DATE) for _ in range(2)] == [1, 1]
    assert warehouse.read(CHARTS).first().borrowers == 502
    (tmp_path / "answer.json").write_text(json.dumps([feed_fields(borrowers=7)]))
    assert cli("land", tmp_path, "--run-date", RUN_DATE) == 0
    assert cli("nightly", "--run-date", RUN_DATE) == 0
    assert warehouse.read(SUMMARY).first().total_borrowers == 9
    assert warehouse.read(CHARTS).first().borrowers == 9


def test_nightly_run_is_rejected_while_another_job_is_running(
    warehouse, cli, monkeypatch, capsys
):
    monkeypatch.setitem(
        JOBS, "headline", lambda *args: cli("nightly", "--from-archive")
    )
    assert dispatch(warehouse, "headline", "all", RUN_TIME).result == 1
    assert "refused: busy: headline" in capsys.readouterr().out
    assert warehouse.version(CHARTS).number == 0


def test_fetch_with_empty_file_is_not_landed(warehouse, cli, tmp_path):
    (tmp_path / "first.json").write_text(json.dumps([feed_fields()]))
    (tmp_path / "second.json").touch()
    assert cli("land", tmp_path) == 1
    assert not warehouse.root.exists("landing")


@pytest.mark.parametrize(
    "command, table",
    [
        ("backfill-charts", "charts"),
        ("seed-charts 2023", "charts"),
        ("compact-history", "facts_history"),
        ("standardize-labels", "label_corrections"),
        ("store-cell-versions", "cell_versions"),
        ("store-filter-cube", "filter_cube"),
        ("archive-year 2023", "facts_history"),
        (f"load-with-quarantine --run-date {RUN_DATE}", "facts_current"),
        (f"merge-snapshot --run-date {RUN_DATE}", "facts_current"),
        (f"chart-snapshot --run-date {RUN_DATE}", "snapshot_charts"),
    ],
)
def test_each_maintenance_command_publishes_its_table(warehouse, cli, command, table):
    assert cli(*command.split()) == 0
    assert warehouse.version(Table(table)).number == 1


def test_cli_replaces_input_table_from_files(warehouse, cli, tmp_path):
    write_rows(tmp_path / "targets.parquet", TARGETS, [("borrowers", 0, 99)])
    assert cli("replace-table", "targets", tmp_path) == 0
    assert_rows_equal(warehouse.read(TARGETS), [("borrowers", 0, 99)])


def test_cli_returns_nonzero_exit_code_for_rejected_commands(cli, capsys):
    assert cli("run", "daily", "all") == 1
    assert "refused: busy" in capsys.readouterr().out
    assert cli("reset-flags") == 0
    assert cli("run", "daily", "all") == 0
    assert cli("run", "ingest", "all") == 1
    assert "not loaded: empty" in capsys.readouterr().out
    assert cli("archive-year", 1999) == 1
    assert cli("query", "no_such_query") == 1


def test_cli_lists_queries_and_saves_results(spark, cli, capsys, tmp_path):
    assert main(["list"]) == 0
    assert "lifetime_lending" in capsys.readouterr().out
    assert cli("query", "lifetime_lending", "--output", tmp_path / "out") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(502, 200)])


def test_cli_stream_processes_available_files(warehouse, cli, tmp_path):
    write_rows(tmp_path / "pools.parquet", OUTSTANDING, [{"active_borrowers": 4}])
    assert cli("stream", "summary", tmp_path) == 0
    assert warehouse.read(SUMMARY).first().total_active_borrowers == 4
