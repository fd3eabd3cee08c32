"""Nightly pipeline that ingests the feed and refreshes the dashboard."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlens.jobs.charts import run_charts
from lendlens.jobs.dispatch import busy_jobs
from lendlens.jobs.headline import run_headline
from lendlens.jobs.ingest import LOADED, load_snapshot
from lendlens.operators.totals import grouped_totals
from lendlens.period import ALL_YEARS, LAST_MONTH_END
from lendlens.plans.charts import LIVE_CHARTS
from lendlens.plans.feed import archived_snapshot
from lendlens.sources.warehouse import Facts, Warehouse
from lendlens.tables import CHARTS, FACTS_CURRENT, FACTS_HISTORY, Table

log = logging.getLogger(__name__)

HISTORY_ROLLUP = Table("history_rollup")
CURRENT_ROLLUP = Table("current_rollup")
STEPS = ("ingest", "headline", "charts")

FeedReader = Callable[[Warehouse, date], DataFrame]


class JobAlreadyRunningError(RuntimeError):
    """Raised when the pipeline cannot start because one of its jobs is marked busy."""


def run_nightly(
    warehouse: Warehouse, run_date: date, read_feed: FeedReader = archived_snapshot
) -> dict[str, object]:
    """Load the run date's snapshot, then refresh the headline metrics and charts.

    Raises `JobAlreadyRunningError` if any of those jobs is busy. The pipeline sets no flags
    itself, since they would block a restart. Instead, each completed step writes a marker file,
    and a restart for the same date resumes from the first incomplete step.

    A rejected snapshot does not stop the pipeline: the dashboard is refreshed from the existing
    facts. The ingest is then retried on every restart, and once it succeeds the refreshes rerun.
    Pass `snapshot_read` as `read_feed` to load from the landing zone instead of the archive.

    Returns the result of each step that ran, keyed by step name.
    """
    if busy_job_names := busy_jobs(warehouse, STEPS):
        raise JobAlreadyRunningError(f"busy: {', '.join(busy_job_names)}")
    return _run_steps(warehouse, run_date, read_feed)


def nightly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = LAST_MONTH_END
) -> DataFrame:
    """Run the nightly pipeline, refreshing the dashboard from the newly loaded facts.

    Dry run in a sandbox; returns the resulting charts table.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    _run_steps(warehouse, run_date, archived_snapshot)
    return warehouse.read(CHARTS)


def _run_steps(
    warehouse: Warehouse, run_date: date, read_feed: FeedReader
) -> dict[str, object]:
    def get_marker_path(outcome: str, step: str) -> str:
        return f"_nightly/{run_date}/{outcome}/{step}.done"

    results, outcome = {}, LOADED
    if not warehouse.root.exists(get_marker_path(LOADED, "ingest")):
        results["ingest"] = validation = load_snapshot(
            warehouse, read_feed(warehouse, run_date)
        )
        outcome = validation.outcome
        if outcome == LOADED:
            warehouse.root.create(get_marker_path(LOADED, "ingest"))

    run_time = datetime.combine(run_date, datetime.now().time())
    refresh_steps = {
        "headline": partial(run_headline, run_time=run_time),
        "charts": run_charts,
    }
    for step, refresh in refresh_steps.items():
        if warehouse.root.exists(get_marker_path(outcome, step)):
            log.info("%s has already finished for %s", step, run_date)
            continue
        results[step] = refresh(
            warehouse, ALL_YEARS, facts=_get_fact_rollups(warehouse)
        )
        warehouse.root.create(get_marker_path(outcome, step))
    return results


def _get_fact_rollups(warehouse: Warehouse) -> Facts:
    """Return materialized rollups of the facts, so each table is scanned only once per change.

    The history is by far the larger table and rarely changes, so most nightly runs skip its scan.
    """
    roll_up = partial(grouped_totals, keys=["loan_year", "province", *LIVE_CHARTS])
    return Facts(
        warehouse.derived(HISTORY_ROLLUP, FACTS_HISTORY, roll_up),
        warehouse.derived(CURRENT_ROLLUP, FACTS_CURRENT, roll_up),
    )
