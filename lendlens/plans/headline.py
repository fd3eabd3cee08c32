"""Headline metrics: lifetime lending, outstanding balances and progress towards targets."""

import calendar
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import safe_divide
from lendlens.operators.merge import set_modified_at, update_all_rows
from lendlens.operators.scopes import (
    filter_current_year,
    aggregate_by_scope,
    filter_by_scope,
)
from lendlens.operators.totals import (
    MergeMode,
    global_totals,
    grouped_totals,
    merge_partials,
    merged_totals,
    align_totals,
)
from lendlens.period import ALL_YEARS, RUN_DATE, Scope, parse_scope
from lendlens.sources.warehouse import Facts, Warehouse
from lendlens.tables import AMOUNT_TOTAL, BALANCES, MEASURES, TARGETS

# Maps each total to its summary column. Note the last two: "financing" is the funding drawn, and
# "repayment" is the funding still to be repaid.
SUMMARY_COLUMNS = {
    "borrowers": "total_borrowers",
    "disbursed": "total_disbursed",
    "active_borrowers": "total_active_borrowers",
    "outstanding_disbursed": "total_outstanding_disbursed",
    "drawn": "total_financing",
    "outstanding_financing": "total_repayment",
}


def current_year_totals(history: DataFrame, as_of: date) -> DataFrame:
    """Return a single row with one table's borrower and disbursed totals for the year of `as_of`."""
    return global_totals(filter_current_year(history, as_of))


def scoped_totals(
    facts: Sequence[DataFrame], scope: Scope, merge: MergeMode = "distinct"
) -> DataFrame:
    """Return a single row of totals for `scope`, used as the denominator of all chart shares."""
    return merged_totals([filter_by_scope(df, scope) for df in facts], merge=merge)


def lifetime_totals(
    facts: Sequence[DataFrame], merge: MergeMode = "distinct"
) -> DataFrame:
    """Return a single row with the all-time borrower and disbursed totals."""
    return scoped_totals(facts, ALL_YEARS, merge)


def outstanding_totals(outstanding: DataFrame) -> DataFrame:
    """Return a single row with the four balances summed over all loan pools."""
    return global_totals(outstanding, BALANCES)


def refresh_targets(
    targets: DataFrame, facts: Facts, as_of: date, include_current: bool = False
) -> DataFrame:
    """Set `achieved` on the `'borrowers'` target to the borrower total for the year of `as_of`.

    Only the history table is counted unless `include_current` is set, so the value changes when
    lending is finalized rather than with each provisional snapshot.
    """
    if include_current:
        totals = scoped_totals(facts, as_of.year)
    else:
        totals = current_year_totals(facts.history, as_of)
    achieved = totals.select(F.col("borrowers").alias("achieved"))
    return update_all_rows(targets, achieved, where=F.col("target_type") == "borrowers")


def update_summary_totals(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Update the summary from a single row of totals, mapped through `SUMMARY_COLUMNS`."""
    return update_all_rows(summary, totals.withColumnsRenamed(SUMMARY_COLUMNS))


def refresh_summary(
    summary: DataFrame,
    facts: Sequence[DataFrame],
    outstanding: DataFrame,
    scope: Scope,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the refreshed summary.

    Balances and the timestamp are always updated. Lifetime totals are updated only if the scope is
    `'all'`; a single-year scope leaves them unchanged and does not read the facts.
    """
    if parse_scope(scope) == ALL_YEARS:
        summary = update_summary_totals(summary, lifetime_totals(facts))
    return set_modified_at(
        update_summary_totals(summary, outstanding_totals(outstanding)), run_time
    )


def compute_totals_by_scope(facts: Facts) -> DataFrame:
    """Return per-table and merged totals by scope. The `'all'` row exists even for empty input."""
    placeholder_row = facts.history.sparkSession.range(0, 1, 1, 1).drop("id")
    partials = {
        table_name: aggregate_by_scope(
            grouped_totals(df, ["loan_year"]).unionByName(
                placeholder_row, allowMissingColumns=True
            ),
            keys=[],
        )
        for table_name, df in facts._asdict().items()
    }
    merged = merge_partials(list(partials.values()), ["scope"])
    return align_totals(partials, ["scope"]).join(merged, "scope")


def compute_target_progress(
    targets: DataFrame, facts: Sequence[DataFrame], as_of: date
) -> DataFrame:
    """Compute progress towards the annual borrower and amount goals, with a run-rate projection."""
    days_in_year = 366 if calendar.isleap(as_of.year) else 365
    days_elapsed = as_of.timetuple().tm_yday
    goal = F.col("goal")
    achieved = F.col("achieved")
    totals = F.col("totals")
    actual = F.when(F.col("target_type") == "borrowers", totals["borrowers"]).otherwise(
        totals["disbursed"]
    )
    remaining = F.when(goal.isNotNull(), F.greatest(goal - achieved, F.lit(0)))
    return (
        targets.filter(F.col("target_type").isin(*MEASURES))
        .withColumn(
            "totals", scoped_totals(facts, as_of.year).select(F.struct("*")).scalar()
        )
        .select(
            "target_type",
            "goal",
            F.zeroifnull(actual).cast(AMOUNT_TOTAL).alias("achieved"),
        )
        .withColumns(
            {
                "remaining": remaining.cast(AMOUNT_TOTAL),
                "progress_pct": safe_divide(achieved * 100, goal),
                "projected": safe_divide(achieved * days_in_year, F.lit(days_elapsed)),
            }
        )
    )


def totals_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly and all-time borrower and disbursed totals, with a breakdown by fact table."""
    return compute_totals_by_scope(Warehouse(spark, data_dir).facts())


def target_progress(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return progress towards the annual goals, counting both current and historical facts."""
    warehouse = Warehouse(spark, data_dir)
    return compute_target_progress(warehouse.read(TARGETS), warehouse.facts(), as_of)
