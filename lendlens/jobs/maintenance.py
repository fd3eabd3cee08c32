"""Fact table maintenance: year-end archiving, history compaction and label standardization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs.daily import remember_history
from lendlens.operators.cells import cell_totals
from lendlens.operators.labels import relabel, spelling_corrections
from lendlens.operators.totals import (
    counted_totals,
    grouped_totals,
    union_tables,
    align_totals,
)
from lendlens.period import RUN_YEAR
from lendlens.session import unsorted_writes
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import (
    FACT_TABLES,
    FACTS_CURRENT,
    FACTS_HISTORY,
    LABELS,
    MEASURES,
    MONTH_KEY,
    Table,
)

LABEL_CORRECTIONS = Table("label_corrections")

_COMPACTION_SUM_COLUMNS = (*MEASURES, "source_rows")


class TotalsMismatchError(RuntimeError):
    """Raised when a rewritten table's totals differ from the original, which is left unchanged."""


def archive_year(warehouse: Warehouse, year: int) -> bool:
    """Move a closed year from the current facts to the history; return False if it has no rows.

    The current rows overwrite that year's history partition, so no month is double-counted and
    no other partition is rewritten. The history is written first: a failure between the two
    writes leaves the year in both tables, and rerunning the job completes the move.
    Do not archive a year again after the next ingest: its few late-arriving rows would overwrite
    the entire partition.
    """
    version = warehouse.version(FACTS_CURRENT)
    current_df = warehouse.read(FACTS_CURRENT, version)
    in_closed_year = F.col("loan_year").eqNullSafe(year)
    if current_df.filter(in_closed_year).isEmpty():
        return False
    remember_history(warehouse)
    warehouse.replace_partitions(FACTS_HISTORY, current_df.filter(in_closed_year))
    warehouse.replace(FACTS_CURRENT, current_df.filter(~in_closed_year), after=version)
    return True


def compact_history(warehouse: Warehouse) -> None:
    """Aggregate the history to one row per cell, storing the input row count in `source_rows`.

    The new files are committed only if their yearly totals match the existing table.
    """
    version = warehouse.version(FACTS_HISTORY)
    history_df = warehouse.read(FACTS_HISTORY, version).withColumn(
        "source_rows", F.lit(1)
    )
    warehouse.replace(
        FACTS_HISTORY,
        cell_totals(history_df, _COMPACTION_SUM_COLUMNS),
        after=version,
        check=lambda compacted_df: check_yearly_totals(history_df, compacted_df),
    )


def check_yearly_totals(old_df: DataFrame, new_df: DataFrame) -> None:
    """Raise `TotalsMismatchError` if any yearly total of a measure or `source_rows` differs."""
    dfs_by_side = {"old": old_df, "new": new_df}
    totals_df = align_totals(
        {
            side: grouped_totals(df, ["loan_year"], _COMPACTION_SUM_COLUMNS)
            for side, df in dfs_by_side.items()
        },
        ["loan_year"],
    )
    old_totals, new_totals = (
        F.struct(*(f"{side}_{name}" for name in _COMPACTION_SUM_COLUMNS))
        for side in dfs_by_side
    )
    mismatch = totals_df.filter(old_totals != new_totals).first()
    if mismatch:
        raise TotalsMismatchError(f"yearly totals differ, for example in {mismatch}")


def standardize_labels(warehouse: Warehouse) -> None:
    """Rewrite both fact tables, standardizing labels that differ only in case or spacing.

    The corrections are also persisted as an audit trail.
    """
    warehouse.replace(
        LABEL_CORRECTIONS, spelling_corrections(warehouse.all_facts(), LABELS)
    )
    apply_corrections = relabel(warehouse.read(LABEL_CORRECTIONS))
    remember_history(warehouse)
    with unsorted_writes(warehouse.spark):
        for table in FACT_TABLES:
            warehouse.update(table, apply_corrections)


def year_end_archive(
    spark: SparkSession, data_dir: str, year: int = RUN_YEAR
) -> DataFrame:
    """Move a closed year to the history so that the next reload does not overwrite it.

    Dry run in a sandbox; returns the resulting row counts and totals per fact table and month.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    archive_year(warehouse, year)
    return union_tables(
        [
            counted_totals(
                warehouse.read(table),
                [F.lit(table.name).alias("table_name"), *MONTH_KEY],
            )
            for table in FACT_TABLES
        ]
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to one row per cell without changing any dashboard metric.

    Dry run in a sandbox; returns the compacted history.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    compact_history(warehouse)
    return warehouse.read(FACTS_HISTORY)


def label_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize label case and spacing so that the charts and map group variants together.

    Dry run in a sandbox; returns each replaced spelling and its canonical form.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    standardize_labels(warehouse)
    return warehouse.read(LABEL_CORRECTIONS)
