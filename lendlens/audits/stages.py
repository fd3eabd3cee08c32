"""Standalone queries for each stage from feed to dashboard, for tracing a metric's lineage."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import round_percent, share_of_total
from lendlens.functions.dates import run_date_parts
from lendlens.jobs.ingest import (
    load_snapshot,
    create_sandbox_with_landing,
    snapshot_ingest,
)
from lendlens.operators.merge import set_modified_at, update_matched, upsert
from lendlens.operators.scopes import filter_current_year, filter_by_scope
from lendlens.operators.totals import (
    preaggregate_facts,
    counted_totals,
    global_totals,
    grouped_totals,
    merged_totals,
    union_partials,
)
from lendlens.period import (
    ALL_YEARS,
    LAST_MONTH_END,
    RUN_DATE,
    RUN_TIME,
    RUN_YEAR,
    Scope,
)
from lendlens.plans import charts, feed, headline, provinces
from lendlens.sources.landing import FETCH_KEY
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import (
    CHARTS,
    COORDINATES,
    FEED_KEYS,
    FEED_RECORDS,
    FEED_RESPONSES,
    MONTH_KEY,
    OUTSTANDING,
    PROVINCE_MAP,
    SUMMARY,
    TARGETS,
)


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request date, request year and record count of each archived snapshot."""
    records_df = Warehouse(spark, data_dir).read(FEED_RECORDS)
    daily_counts_df = records_df.groupBy("cutoff_date").agg(
        F.count("*").alias("records")
    )
    return daily_counts_df.select(*run_date_parts(F.col("cutoff_date")), "records")


def landed_records(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw, untyped records fetched for the run date, with their response ids."""
    snapshot_df = feed.snapshot_read(
        create_sandbox_with_landing(spark, data_dir), run_date
    )
    return snapshot_df.filter(feed.is_record()).select(
        "response_id", "position", *FEED_KEYS.values()
    )


def fetch_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation counts that the ingest uses to accept or reject each fetch."""
    responses_df = Warehouse(spark, data_dir).read(FEED_RESPONSES)
    return feed.validate_snapshot(feed.decode_responses(responses_df), FETCH_KEY)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid archived record to a fact row."""
    return feed.extract_valid_facts(
        Warehouse(spark, data_dir).read(FEED_RECORDS), keep=["record_id"]
    )


def reloaded_facts(
    spark: SparkSession, data_dir: str, as_of: date = LAST_MONTH_END
) -> DataFrame:
    """Return the current facts after a dry-run reload from an archived snapshot."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    load_snapshot(warehouse, feed.archived_snapshot(warehouse, as_of))
    return warehouse.facts().current


def ingested_months(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return monthly row counts and totals of the current facts after a dry-run ingest."""
    return counted_totals(snapshot_ingest(spark, data_dir, run_date), MONTH_KEY)


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table with its declared schema, as the jobs do."""
    return Warehouse(spark, data_dir).facts().history


def facts_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope = RUN_YEAR
) -> DataFrame:
    """Return the rows from both fact tables that feed the charts for a scope."""
    return filter_by_scope(Warehouse(spark, data_dir).all_facts(), scope)


def facts_behind_target(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the history rows that count towards the borrower target."""
    return filter_current_year(history_rows(spark, data_dir), as_of)


def placed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current facts to their map coordinates."""
    warehouse = Warehouse(spark, data_dir)
    return provinces.coordinate_join(
        warehouse.facts().current, warehouse.read(COORDINATES)
    )


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table's contribution to the lifetime totals."""
    return global_totals(history_rows(spark, data_dir))


def history_subtotals(
    spark: SparkSession, data_dir: str, dim: str = "province"
) -> DataFrame:
    """Aggregate the history table by label, keeping null and `''` as separate groups."""
    return grouped_totals(history_rows(spark, data_dir), [dim])


def counted_subtotals(
    spark: SparkSession, data_dir: str, dim: str = "province"
) -> DataFrame:
    """Union the subtotals of both fact tables, deduplicating those that are identical in both."""
    facts = Warehouse(spark, data_dir).facts()
    return union_partials([grouped_totals(df, [dim]) for df in facts])


def label_totals(
    spark: SparkSession, data_dir: str, dim: str = "province"
) -> DataFrame:
    """Sum the deduplicated subtotals per label."""
    return merged_totals(Warehouse(spark, data_dir).facts(), [dim])


def long_form_totals(
    spark: SparkSession, data_dir: str, dim: str = "province"
) -> DataFrame:
    """Return the per-label totals in long format, keyed like the charts table."""
    return charts.to_chart_rows(label_totals(spark, data_dir, dim), dim, ALL_YEARS)


def exact_shares(
    spark: SparkSession, data_dir: str, dim: str = "province"
) -> DataFrame:
    """Return each label's unrounded percentage of lifetime borrowers."""
    return _compute_borrower_shares(spark, data_dir, dim).withColumn(
        "share", F.col("share").cast("double")
    )


def whole_shares(
    spark: SparkSession, data_dir: str, dim: str = "province"
) -> DataFrame:
    """Return each label's percentage of lifetime borrowers, rounded as in the charts."""
    shares_df = _compute_borrower_shares(spark, data_dir, dim)
    return shares_df.select(dim, "borrowers", round_percent("share").alias("share_pct"))


def run_year_lending(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the current-year totals used to refresh the borrower target."""
    return headline.current_year_totals(history_rows(spark, data_dir), as_of)


def lifetime_lending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's lifetime borrower and disbursement totals."""
    return headline.lifetime_totals(Warehouse(spark, data_dir).facts())


def balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's four balance totals under their source column names."""
    return headline.outstanding_totals(Warehouse(spark, data_dir).read(OUTSTANDING))


def stamped_balances(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the balance totals with `modified_at` set to the run time."""
    return set_modified_at(balance_totals(spark, data_dir), run_time)


def summary_with_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary with recomputed balances and all other columns unchanged."""
    summary_df = Warehouse(spark, data_dir).read(SUMMARY)
    return headline.update_summary_totals(summary_df, balance_totals(spark, data_dir))


def next_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview the summary that an all-years refresh would write."""
    warehouse = Warehouse(spark, data_dir)
    return headline.refresh_summary(
        warehouse.read(SUMMARY),
        warehouse.facts(),
        warehouse.read(OUTSTANDING),
        ALL_YEARS,
        run_time,
    )


def provisional_targets(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Preview the targets with the current facts included."""
    warehouse = Warehouse(spark, data_dir)
    targets_df = warehouse.read(TARGETS)
    return headline.refresh_targets(
        targets_df, warehouse.facts(), as_of, include_current=True
    )


def next_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the province map that a refresh would write."""
    warehouse = Warehouse(spark, data_dir)
    stored_df = warehouse.read(PROVINCE_MAP)
    return provinces.refresh_map(
        stored_df, warehouse.facts(), warehouse.read(COORDINATES)
    )


def map_without_new_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored map with updated totals, leaving provinces and coordinates unchanged."""
    stored_df = Warehouse(spark, data_dir).read(PROVINCE_MAP)
    return update_matched(stored_df, label_totals(spark, data_dir), ["province"])


def map_with_new_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map with totals upserted. Coordinates are unchanged, or null for new provinces."""
    stored_df = Warehouse(spark, data_dir).read(PROVINCE_MAP)
    return upsert(stored_df, label_totals(spark, data_dir), ["province"])


def charts_with_new_labels(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Preview a chart refresh in upsert mode, which also inserts missing labels."""
    warehouse = Warehouse(spark, data_dir)
    return charts.refresh_charts(
        warehouse.read(CHARTS), warehouse.facts(), scope, mode="upsert"
    )


def _compute_borrower_shares(spark: SparkSession, data_dir: str, dim: str) -> DataFrame:
    facts = preaggregate_facts(Warehouse(spark, data_dir).facts(), [dim])
    total = headline.lifetime_totals(facts).select("borrowers").scalar()
    share = share_of_total("borrowers", total).alias("share")
    return merged_totals(facts, [dim]).select(dim, "borrowers", share)
