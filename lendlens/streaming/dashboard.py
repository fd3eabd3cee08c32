"""Streaming jobs that refresh the dashboard's charts, province map and summary.

The state store holds a few running totals per label. Each micro-batch rewrites the serving table
from those totals, so writes are idempotent. Historical facts come from materialized subtotals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlens.operators.merge import set_modified_at, upsert
from lendlens.operators.scopes import filter_by_scope
from lendlens.operators.totals import grouped_totals, union_with_table_no
from lendlens.period import RUN_YEAR, Scope, parse_scope
from lendlens.plans.charts import (
    CHART_KEY,
    LIVE_CHARTS,
    charts_from_combinations,
    combination_totals,
)
from lendlens.plans.feed import extract_valid_facts
from lendlens.plans.headline import outstanding_totals, update_summary_totals
from lendlens.plans.provinces import province_totals
from lendlens.sources.warehouse import Warehouse
from lendlens.streaming.runner import for_each_batch, replay
from lendlens.tables import (
    COORDINATES,
    FACTS_CURRENT,
    FACTS_HISTORY,
    FEED_RECORDS,
    OUTSTANDING,
    SUMMARY,
    Table,
)

LIVE_CHART_ROWS = Table("live_charts")
LIVE_MAP = Table("live_province_map")
HISTORY_BY_PROVINCE = Table("history_province_subtotals")


def keep_charts_live(
    warehouse: Warehouse, current: DataFrame, scope: Scope
) -> DataStreamWriter:
    """Upsert a scope's charts from a stream of current facts, recomputing all shares per batch."""
    scope = parse_scope(scope)
    history_table = Table(f"history_combinations_{scope}")

    def aggregate_facts(facts: DataFrame) -> DataFrame:
        return combination_totals(filter_by_scope(facts, scope), LIVE_CHARTS)

    def write_batch(running_totals: DataFrame, tag: str) -> None:
        history = warehouse.derived(history_table, FACTS_HISTORY, aggregate_facts)
        updates = charts_from_combinations(
            union_with_table_no([history, running_totals]), scope
        )
        warehouse.update(
            LIVE_CHART_ROWS, lambda df: upsert(df, updates, CHART_KEY), like=updates
        )

    job_name = f"{LIVE_CHART_ROWS.name}_{scope}"
    return for_each_batch(
        warehouse, job_name, aggregate_facts(current), write_batch, mode="complete"
    )


def keep_map_live(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Overwrite the map from streamed feed records, using the latest snapshot as current facts."""

    def write_batch(snapshots: DataFrame, tag: str) -> None:
        history = warehouse.derived(
            HISTORY_BY_PROVINCE,
            FACTS_HISTORY,
            lambda facts: grouped_totals(facts, ["province"]),
        )
        latest_date = snapshots.agg(F.max("cutoff_date")).first()[0]
        facts = [history, snapshots.filter(F.col("cutoff_date") == latest_date)]
        warehouse.replace(
            LIVE_MAP, province_totals(facts, warehouse.read(COORDINATES)), tag=tag
        )

    running_totals = grouped_totals(
        extract_valid_facts(records), ["cutoff_date", "province"]
    )
    return for_each_batch(
        warehouse, LIVE_MAP.name, running_totals, write_batch, mode="complete"
    )


def keep_summary_live(warehouse: Warehouse, balances: DataFrame) -> DataStreamWriter:
    """Update the summary's four balances with running totals from the balance stream."""

    def write_batch(totals: DataFrame, tag: str) -> None:
        warehouse.update(
            SUMMARY,
            lambda summary: set_modified_at(update_summary_totals(summary, totals)),
        )

    running_totals = outstanding_totals(balances)
    return for_each_batch(
        warehouse, SUMMARY.name, running_totals, write_batch, mode="complete"
    )


def stream_chart_refresh(
    spark: SparkSession, data_dir: str, scope: Scope = RUN_YEAR
) -> DataFrame:
    """Refresh the current year's five charts from streamed facts and the stored history.

    Replays the current facts through `keep_charts_live` and returns the stored charts.
    """
    job = partial(keep_charts_live, scope=scope)
    return replay(Warehouse(spark, data_dir), FACTS_CURRENT, job).read(LIVE_CHART_ROWS)


def stream_province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the province map from the feed, with each snapshot superseding the previous one.

    Replays the feed records through `keep_map_live` and returns the stored map.
    """
    return replay(Warehouse(spark, data_dir), FEED_RECORDS, keep_map_live).read(
        LIVE_MAP
    )


def stream_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the summary's four balances from a stream of loan pool balances.

    Replays the balances through `keep_summary_live` and returns the stored summary.
    """
    return replay(Warehouse(spark, data_dir), OUTSTANDING, keep_summary_live).read(
        SUMMARY
    )
