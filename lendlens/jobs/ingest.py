"""Ingestion jobs that validate feed snapshots before loading them into the fact tables."""

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.records import record_error_reason
from lendlens.jobs.daily import remember_history
from lendlens.operators.totals import counted_totals, union_tables
from lendlens.period import RUN_DATE
from lendlens.plans.feed import (
    decode_responses,
    project_facts,
    extract_valid_facts,
    is_record,
    get_latest_snapshot,
    snapshot_read,
    validate_snapshot,
)
from lendlens.plans.snapshots import merge_cells
from lendlens.sources.landing import FETCH_KEY, land_responses, read_landed_responses
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import (
    FACTS_CURRENT,
    FACTS_HISTORY,
    FEED_RECORDS,
    FEED_RESPONSES,
    MONTH_KEY,
    Table,
)

log = logging.getLogger(__name__)

QUARANTINE = Table("quarantined_records", partition_by="cutoff_date")

LOADED = "loaded"

_BACKLOG_REPORT_SCHEMA = (
    "cutoff_date date, request_year int, failed_bodies bigint, records bigint, bad_records bigint,"
    " outcome string, table_rows bigint, table_borrowers bigint"
)


@dataclass(frozen=True)
class ValidationResult:
    """Validation counts and load outcome for a snapshot."""

    failed_bodies: int
    records: int
    bad_records: int
    outcome: str


def validate_snapshot_counts(
    failed_bodies: int, records: int, bad_records: int, allow_empty: bool = False
) -> ValidationResult:
    """Accept or reject a snapshot. A load overwrites the whole table, so any error rejects it."""
    if failed_bodies:
        outcome = "failed_fetch"
    elif bad_records:
        outcome = "bad_records"
    elif not records and not allow_empty:
        outcome = "empty"
    else:
        outcome = LOADED
    return ValidationResult(failed_bodies, records, bad_records, outcome)


def overwrite_current_facts(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Overwrite all current facts, regardless of year, with the records of a validated feed."""
    warehouse.replace(FACTS_CURRENT, project_facts(feed_df.filter(is_record())))


def load_snapshot(
    warehouse: Warehouse, feed_df: DataFrame, allow_empty: bool = False
) -> ValidationResult:
    """Validate an entire decoded feed and overwrite the current facts only if it passes."""
    validation = validate_snapshot_counts(
        **validate_snapshot(feed_df).first().asDict(), allow_empty=allow_empty
    )
    if validation.outcome == LOADED:
        overwrite_current_facts(warehouse, feed_df)
    else:
        log.warning(
            "snapshot refused, the current facts stay as they are: %s", validation
        )
    return validation


def ingest_snapshot(
    warehouse: Warehouse, run_date: date, allow_empty: bool = False
) -> ValidationResult:
    """Run the ingest job: load the fetch for the run date and its year from the landing zone."""
    return load_snapshot(warehouse, snapshot_read(warehouse, run_date), allow_empty)


def validate_fetches(
    responses_df: DataFrame,
) -> dict[tuple[date, int], ValidationResult]:
    """Validate all fetches in one pass, log rejections and return the results, oldest first."""
    count_rows = validate_snapshot(decode_responses(responses_df), FETCH_KEY).collect()
    validations = {
        (cutoff_date, year): validate_snapshot_counts(*counts)
        for cutoff_date, year, *counts in sorted(count_rows)
    }
    for (cutoff_date, year), validation in validations.items():
        if validation.outcome != LOADED:
            log.warning("fetch of %s on %s refused: %s", year, cutoff_date, validation)
    return validations


def ingest_backlog(warehouse: Warehouse) -> DataFrame:
    """Ingest every fetch in the landing zone, oldest first, skipping any that fail validation.

    Returns each fetch's validation result with the table's resulting row count and borrower total.
    """

    def get_table_stats() -> Row:
        return (
            warehouse.read(FACTS_CURRENT).agg(F.count("*"), F.sum("borrowers")).first()
        )

    report_rows, table_stats = [], get_table_stats()
    for fetch_key, validation in validate_fetches(
        read_landed_responses(warehouse)
    ).items():
        if validation.outcome == LOADED:
            overwrite_current_facts(warehouse, snapshot_read(warehouse, *fetch_key))
            table_stats = get_table_stats()
        report_rows.append((*fetch_key, *astuple(validation), *table_stats))
    return warehouse.spark.createDataFrame(
        report_rows, _BACKLOG_REPORT_SCHEMA
    ).coalesce(1)


def reload_closed_years(warehouse: Warehouse, run_date: date) -> None:
    """Backfill the history by overwriting each prior year's partition with its latest valid fetch.

    Records outside a fetch's requested year are ignored, and a year with no matching records is
    left unchanged. The partitions are replaced atomically, and no other year is rewritten.
    """
    closed_responses_df = read_landed_responses(warehouse).filter(
        F.col("request_year") < run_date.year
    )
    validations = validate_fetches(closed_responses_df).items()
    latest_date_by_year = {
        year: cutoff_date
        for (cutoff_date, year), validation in validations
        if validation.outcome == LOADED
    }
    yearly_dfs = [
        extract_valid_facts(
            snapshot_read(warehouse, cutoff_date, year), keep=()
        ).filter(F.col("loan_year") == year)
        for year, cutoff_date in latest_date_by_year.items()
    ]
    if yearly_dfs:
        remember_history(warehouse)
        warehouse.replace_partitions(FACTS_HISTORY, union_tables(yearly_dfs))


def archive_fetch(warehouse: Warehouse, run_date: date) -> None:
    """Archive all records of the run date's fetch, valid or not, as that date's snapshot."""
    records_df = snapshot_read(warehouse, run_date).filter(is_record())
    record_id = F.xxhash64("response_id", "position")
    warehouse.replace_partitions(
        FEED_RECORDS, records_df.withColumn("record_id", record_id)
    )


def load_with_quarantine(
    warehouse: Warehouse, cutoff_date: date | None = None, allow_empty: bool = False
) -> bool:
    """Load an archived snapshot (the latest by default), quarantining its invalid records.

    Invalid records overwrite that date's quarantine partition, with their raw fields and an error
    reason. Valid records overwrite the current facts and keep their `record_id`, so every record
    can be traced to one of the two tables. If there are no valid records, leaves the current facts
    unchanged and returns False, unless `allow_empty` is set.
    """
    archive_df = warehouse.read(FEED_RECORDS)
    cutoff_date = cutoff_date or archive_df.agg(F.max("cutoff_date")).first()[0]
    records_df = archive_df.filter(F.col("cutoff_date") == cutoff_date)
    invalid_df = records_df.withColumn("reason", record_error_reason()).filter(
        F.col("reason").isNotNull()
    )
    warehouse.replace_partitions(QUARANTINE, invalid_df, [cutoff_date])
    valid_df = extract_valid_facts(records_df, keep=["record_id"])
    if not allow_empty and valid_df.isEmpty():
        log.warning(
            "no good record on %s, the current facts stay as they are", cutoff_date
        )
        return False
    warehouse.replace(FACTS_CURRENT, valid_df)
    return True


def merge_snapshot(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Upsert a partial snapshot into the current facts, keeping cells absent from the snapshot."""
    warehouse.update(
        FACTS_CURRENT,
        lambda current_df: merge_cells(current_df, extract_valid_facts(records_df)),
    )


def create_sandbox_with_landing(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a sandbox and populate its landing zone with the stored responses."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    land_responses(warehouse, warehouse.read(FEED_RESPONSES))
    return warehouse


def snapshot_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the responses and overwrite the current facts with the run date's fetch if it is valid.

    Dry run in a sandbox; returns the resulting current facts.
    """
    warehouse = create_sandbox_with_landing(spark, data_dir)
    ingest_snapshot(warehouse, run_date)
    return warehouse.facts().current


def snapshot_ingest_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetches in order, rejecting failed, invalid or empty ones to prevent data loss.

    Dry run in a sandbox; returns each fetch's validation result and the resulting table stats.
    """
    return ingest_backlog(create_sandbox_with_landing(spark, data_dir))


def history_year_reload(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill closed years from the source, overwriting each with its latest valid fetch.

    Dry run in a sandbox; returns monthly row counts and totals for the resulting history.
    """
    warehouse = create_sandbox_with_landing(spark, data_dir)
    reload_closed_years(warehouse, run_date)
    return counted_totals(warehouse.read(FACTS_HISTORY), MONTH_KEY)


def feed_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot, quarantining invalid records instead of rejecting the whole load.

    Dry run in a sandbox; returns valid records as facts and invalid ones with their error reason.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    load_with_quarantine(warehouse, allow_empty=True)
    quarantined_df = warehouse.read(QUARANTINE).select("record_id", "reason")
    return union_tables(
        [quarantined_df, warehouse.read(FACTS_CURRENT)], fill_missing=True
    )


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot, which may be incomplete, into the current facts by cell.

    Dry run in a sandbox; returns the merged table with the `action` taken on each cell.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    merge_snapshot(warehouse, get_latest_snapshot(warehouse.read(FEED_RECORDS)))
    return warehouse.read(FACTS_CURRENT)
