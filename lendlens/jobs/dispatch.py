"""Dispatch jobs by name, using a status flag as a lock to prevent concurrent runs of a job.

The flags are persisted in a table, so they apply across processes. A failed job stays marked
busy, and further runs are rejected until an operator investigates and calls `reset_flags`.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs.charts import run_charts
from lendlens.jobs.daily import run_daily
from lendlens.jobs.headline import run_headline
from lendlens.jobs.ingest import ingest_snapshot, create_sandbox_with_landing
from lendlens.operators.totals import union_tables
from lendlens.period import RUN_TIME, RUN_YEAR, Scope, is_scope
from lendlens.sources.warehouse import ConcurrentModificationError, Warehouse
from lendlens.tables import JOB_FLAGS, SUMMARY

log = logging.getLogger(__name__)

IDLE, BUSY = "0", "1"
RAN = "ran"

JOBS: dict[str, Callable[[Warehouse, Scope, datetime], object]] = {
    "ingest": lambda warehouse, scope, run_time: ingest_snapshot(
        warehouse, run_time.date()
    ),
    "headline": run_headline,
    "charts": lambda warehouse, scope, run_time: run_charts(warehouse, scope),
    "daily": lambda warehouse, scope, run_time: run_daily(warehouse),
}

# One valid request per job, plus an invalid scope and an unknown job that must both be rejected.
TRIAL_REQUESTS = (
    ("ingest", "all"),
    ("headline", "ALL"),
    ("headline", "all"),
    ("charts", str(RUN_YEAR)),
    ("daily", "all"),
    ("export", "all"),
)


class DispatchResult(NamedTuple):
    """Request outcome: `'ran'` (with the job's result), `'bad_scope'`, `'unknown'` or `'busy'`."""

    outcome: str
    result: object = None


def dispatch(
    warehouse: Warehouse, job_name: str, scope: Scope, run_time: datetime
) -> DispatchResult:
    """Validate a request and run the job while holding its flag. Rejections write nothing."""
    rejection_reason = (
        _acquire_job_flag(warehouse, job_name) if is_scope(scope) else "bad_scope"
    )
    if rejection_reason:
        log.warning(
            "job %r with scope %r was not started: %s",
            job_name,
            scope,
            rejection_reason,
        )
        return DispatchResult(rejection_reason)
    result = JOBS[job_name](warehouse, scope, run_time)
    _release_job_flag(warehouse, F.col("job_name") == job_name)
    return DispatchResult(RAN, result)


def busy_jobs(warehouse: Warehouse, job_names: Sequence[str]) -> list[str]:
    """Return the jobs in `job_names` that have a flag and would be rejected as busy."""
    flags = (
        warehouse.read(JOB_FLAGS).filter(F.col("job_name").isin(*job_names)).collect()
    )
    idle_jobs = {flag.job_name for flag in flags if flag.status == IDLE}
    return sorted({flag.job_name for flag in flags} - idle_jobs)


def reset_flags(warehouse: Warehouse) -> None:
    """Mark every job idle. Call this only when no job is running."""
    _release_job_flag(warehouse, F.lit(True))


def job_dispatch(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str]] = TRIAL_REQUESTS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Dispatch requests in order, running a job only if it is idle with a valid name and scope.

    Dry run in a sandbox; returns each outcome with the resulting flag state and summary total.
    """
    warehouse = create_sandbox_with_landing(spark, data_dir)
    report_dfs = []
    for request_no, (job_name, scope) in enumerate(requests, start=1):
        outcome = dispatch(warehouse, job_name, scope, run_time).outcome
        is_idle = (F.col("job_name") == job_name) & (F.col("status") == IDLE)
        state_df = union_tables(
            [warehouse.read(JOB_FLAGS), warehouse.read(SUMMARY)], fill_missing=True
        )
        report_dfs.append(
            state_df.agg(
                F.lit(request_no).alias("request_no"),
                F.lit(job_name).alias("job_name"),
                F.lit(scope).alias("scope"),
                F.lit(outcome).alias("outcome"),
                (F.count_if(is_idle) > 0).alias("idle_after"),
                F.max("total_active_borrowers").alias("active_borrowers"),
            )
        )
    return union_tables(report_dfs)


def _acquire_job_flag(warehouse: Warehouse, job_name: str) -> str | None:
    """Mark the job busy and return None, or return the rejection reason.

    Uses optimistic concurrency control, so only one concurrent run can acquire the flag.
    """
    if job_name not in JOBS:
        return "unknown"
    job_filter = F.col("job_name") == job_name
    while True:
        version = warehouse.version(JOB_FLAGS)
        flags_df = warehouse.read(JOB_FLAGS, version)
        statuses = {row.status for row in flags_df.filter(job_filter).collect()}
        if IDLE not in statuses:
            return "busy" if statuses else "unknown"
        try:
            warehouse.replace(
                JOB_FLAGS, _with_status(flags_df, job_filter, BUSY), after=version
            )
            return None
        except ConcurrentModificationError:
            log.info(
                "the flags changed while %s was starting; reading them again", job_name
            )


def _release_job_flag(warehouse: Warehouse, condition: Column) -> None:
    warehouse.update(
        JOB_FLAGS, lambda flags_df: _with_status(flags_df, condition, IDLE)
    )


def _with_status(flags_df: DataFrame, condition: Column, status: str) -> DataFrame:
    return flags_df.withColumn(
        "status", F.when(condition, status).otherwise(F.col("status"))
    )
