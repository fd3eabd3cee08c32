"""Streaming jobs that track cells and intermediaries across snapshots.

Their state grows with the data and never expires, so it is stored in tables rather than in Spark's
state store.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlens.functions.text import or_blank
from lendlens.operators.totals import grouped_totals, union_tables
from lendlens.plans.feed import extract_valid_facts
from lendlens.plans.snapshots import latest_cells, snapshot_dates
from lendlens.sources.scratch import cached
from lendlens.sources.warehouse import Warehouse
from lendlens.streaming.compaction import compact
from lendlens.streaming.runner import for_each_batch, replay
from lendlens.tables import FEED_RECORDS, Table

LATEST_CELLS = Table("latest_cells")
LINKAGE_SNAPSHOTS = Table("linkage_snapshots", partition_by="cutoff_date")
RESTATEMENT_ALERTS = Table("restatement_alerts", partition_by="cutoff_date")


def track_cells(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Maintain each cell's totals from its latest snapshot, regardless of record arrival order.

    Upserts are merge-on-read: a batch only appends its own totals, so its cost is proportional to
    its size. They are merged with earlier totals when the table is read or compacted.
    """

    def write_batch(batch: DataFrame, tag: str) -> None:
        if warehouse.version(LATEST_CELLS).tag != tag:
            warehouse.append(LATEST_CELLS, latest_cells(batch), tag=tag)
        compact(warehouse, LATEST_CELLS, partial(latest_cells, summed=True))

    return for_each_batch(
        warehouse, LATEST_CELLS.name, extract_valid_facts(records), write_batch
    )


def read_tracked_cells(warehouse: Warehouse) -> DataFrame:
    """Read the `track_cells` output, flagging cells not in the latest snapshot as `withdrawn`."""
    cells = warehouse.read(LATEST_CELLS)
    is_withdrawn = F.col("cutoff_date") < cells.agg(F.max("cutoff_date")).scalar()
    return latest_cells(cells, summed=True).withColumn("withdrawn", is_withdrawn)


def watch_restatements(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Maintain an alert for each decrease in a linkage's year-to-date borrowers between snapshots.

    A late record can raise or clear an alert, so each batch recomputes the alerts for the snapshots
    it affects and for the snapshot after each of them.
    """

    def write_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch):
            batch_dates = snapshot_dates(batch)
            if warehouse.version(LINKAGE_SNAPSHOTS).tag != tag:
                existing = warehouse.read_or_empty(LINKAGE_SNAPSHOTS, like=batch)
                combined = union_tables(
                    [existing.filter(F.col("cutoff_date").isin(batch_dates)), batch]
                )
                totals = grouped_totals(
                    combined, ["cutoff_date", "linkage"], ["borrowers"]
                )
                warehouse.replace_partitions(LINKAGE_SNAPSHOTS, totals, tag=tag)
        _refresh_alerts(warehouse, batch_dates)

    facts = extract_valid_facts(records).select(
        "cutoff_date", or_blank("linkage"), "borrowers"
    )
    return for_each_batch(warehouse, RESTATEMENT_ALERTS.name, facts, write_batch)


def find_declining_linkages(
    totals: DataFrame, date_pairs: Collection[tuple[date, date]]
) -> DataFrame:
    """Return the linkages whose borrower count decreased between each pair of dates.

    A missing linkage counts as 0. Each total is exploded into one row for the pair that ends on its
    date and one for the pair that starts on it.
    """
    day = F.col("day")
    starts, ends = (
        F.lit([pair[i] for pair in date_pairs]).cast("array<date>") for i in (0, 1)
    )
    next_date_map = F.map_from_arrays(starts, ends)
    previous_date_map = F.map_from_arrays(ends, starts)

    def sum_borrowers_on(date_col: str) -> Column:
        return F.zeroifnull(F.sum(F.when(day == F.col(date_col), F.col("borrowers"))))

    return (
        totals.withColumnRenamed("cutoff_date", "day")
        .filter(day.isin([cutoff for pair in date_pairs for cutoff in pair]))
        .withColumn(
            "cutoff_date", F.explode(F.array(day, F.try_element_at(next_date_map, day)))
        )
        .withColumn("previous_date", F.try_element_at(previous_date_map, "cutoff_date"))
        .filter(F.col("previous_date").isNotNull())
        .groupBy("linkage", "cutoff_date", "previous_date")
        .agg(
            sum_borrowers_on("previous_date").alias("previous_borrowers"),
            sum_borrowers_on("cutoff_date").alias("borrowers"),
        )
        .filter(F.col("borrowers") < F.col("previous_borrowers"))
    )


def stream_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each cell's latest totals; late records from older snapshots never overwrite them.

    Replays the feed records through `track_cells` and returns the stored cells.
    """
    return read_tracked_cells(
        replay(Warehouse(spark, data_dir), FEED_RECORDS, track_cells)
    )


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on intermediaries whose year-to-date borrowers decrease, which implies a restatement.

    Replays the feed records through `watch_restatements` and returns the alerts that remain active.
    """
    warehouse = replay(Warehouse(spark, data_dir), FEED_RECORDS, watch_restatements)
    return warehouse.read(RESTATEMENT_ALERTS)


def _refresh_alerts(warehouse: Warehouse, batch_dates: Collection[date]) -> None:
    cutoff_dates = map(date.fromisoformat, warehouse.partitions(LINKAGE_SNAPSHOTS))
    date_pairs = [
        (start, end)
        for start, end in pairwise(cutoff_dates)
        if start.year == end.year and (start in batch_dates or end in batch_dates)
    ]
    alerts = find_declining_linkages(warehouse.read(LINKAGE_SNAPSHOTS), date_pairs)
    warehouse.replace_partitions(
        RESTATEMENT_ALERTS, alerts, [end for _, end in date_pairs]
    )
