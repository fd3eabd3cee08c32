"""Recovery drills that inject a failure mid-write and report how the job recovers.

Recovery depends on the file system's rename and listing semantics, so test it on the cluster's
own storage before a real failure occurs. Run the drills in a sandbox.
"""

from contextlib import suppress
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs.dispatch import BUSY, dispatch, reset_flags
from lendlens.jobs.ingest import load_snapshot
from lendlens.operators.totals import counted_totals, union_tables
from lendlens.period import ALL_YEARS, LAST_MONTH_END
from lendlens.plans.feed import archived_snapshot
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import FACTS_CURRENT, JOB_FLAGS, MONTH_KEY, PROVINCE_MAP, Table


class InjectedFailure(RuntimeError):
    """Raised when a drill deliberately fails a write."""


class FailingWarehouse(Warehouse):
    """Warehouse over the same tables that fails writes to `failing_table` on the last row."""

    def __init__(self, warehouse: Warehouse, failing_table: Table):
        super().__init__(warehouse.spark, warehouse.root.location, warehouse.parent)
        self._failing = failing_table

    def write_load(self, table: Table, df: DataFrame) -> list[str]:
        if table != self._failing:
            return super().write_load(table, df)
        message = f"stopped while writing {table.name}"
        row_id = F.monotonically_increasing_id()
        # Match the writer's sort order so that earlier rows are written before the last one fails.
        df = df.sortWithinPartitions(table.partition_by or df.columns[0])
        last_row_id = df.select(row_id.alias("number")).agg(F.max("number")).first()[0]
        try:
            super().write_load(
                table, df.filter(F.assert_true(row_id != last_row_id, message).isNull())
            )
        except (PySparkException, Py4JJavaError) as error:
            if message not in str(error):
                raise
            raise InjectedFailure(message) from error
        raise InjectedFailure(f"{message}, which had no row to fail on")


def run_ingest_recovery_drill(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Fail a reload mid-write, restart it, then rerun it.

    Returns the monthly row counts and totals visible to readers after each phase.
    """
    phases = {
        "stopped": FailingWarehouse(warehouse, FACTS_CURRENT),
        "restarted": warehouse,
        "rerun": warehouse,
    }
    feed_df = archived_snapshot(warehouse, run_date)
    phase_dfs = []
    for phase, target in phases.items():
        with suppress(InjectedFailure):
            load_snapshot(target, feed_df)
        phase_dfs.append(warehouse.facts().current.withColumn("phase", F.lit(phase)))
    return counted_totals(union_tables(phase_dfs), ["phase", *MONTH_KEY])


def run_headline_recovery_drill(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Fail the headline job on its last table, retry it, then reset the flags and rerun it.

    Returns the busy job count and the province map's row count and borrower total after each phase.
    """

    def dispatch_headline(target: Warehouse) -> None:
        with suppress(InjectedFailure):
            dispatch(target, "headline", ALL_YEARS, run_time)

    phases = {
        "stopped": lambda: dispatch_headline(FailingWarehouse(warehouse, PROVINCE_MAP)),
        "refused": lambda: dispatch_headline(warehouse),
        "reset": lambda: reset_flags(warehouse),
        "finished": lambda: dispatch_headline(warehouse),
    }
    phase_dfs = []
    for phase, action in phases.items():
        action()
        busy_df = warehouse.read(JOB_FLAGS).filter(F.col("status") == BUSY).distinct()
        state_df = union_tables(
            [busy_df, warehouse.read(PROVINCE_MAP)], fill_missing=True
        )
        phase_dfs.append(
            state_df.agg(
                F.lit(phase).alias("phase"),
                F.count("job_name").alias("busy_jobs"),
                F.count("province").alias("map_rows"),
                F.sum("borrowers").alias("map_borrowers"),
            )
        )
    return union_tables(phase_dfs)


def ingest_restart(
    spark: SparkSession, data_dir: str, run_date: date = LAST_MONTH_END
) -> DataFrame:
    """Show that a failed reload exposes no partial data and a restart loads each row exactly once.

    Dry run in a sandbox; returns row counts and totals per phase and month.
    """
    return run_ingest_recovery_drill(Warehouse(spark, data_dir).sandbox(), run_date)
