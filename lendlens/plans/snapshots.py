"""Change data capture and version history across consecutive snapshots.

A *snapshot* is the set of valid records for one `cutoff_date` and restates the whole year to date.
The `snapshots` argument holds fact rows with that date, as returned by `extract_valid_facts`. Hot
cells (those with very many records) are pre-aggregated by date to avoid skewed window partitions.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import safe_divide
from lendlens.functions.dates import has_valid_month
from lendlens.functions.text import or_blank
from lendlens.operators.joins import broadcast_if_small, join_groups
from lendlens.operators.totals import grouped_totals, packed, union_tables, align_totals
from lendlens.plans.feed import extract_valid_facts
from lendlens.session import shuffle_partitions
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import AMOUNT_TOTAL, CELL_KEY, FEED_RECORDS, MEASURES, MONTH_KEY

# A cell is considered hot at roughly 2,500 or more records in one snapshot.
_SAMPLE_FRACTION = 0.002
_HOT_CELL_MIN_SAMPLES = 5
_HOT_CELLS_PER_TASK = 10


def snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates in ascending order (at most one per day)."""
    return sorted(
        row.cutoff_date for row in snapshots.select("cutoff_date").distinct().collect()
    )


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per `cutoff_date`, with the previous and next snapshot dates."""
    index = F.col("index")
    indexed_dates = _snapshot_date_array(snapshots).select(
        "dates", F.posexplode("dates").alias("index", "cutoff_date")
    )
    return indexed_dates.select(
        "cutoff_date",
        F.get("dates", index - 1).alias("previous_date"),
        F.get("dates", index + 1).alias("next_date"),
    )


def cross_join_snapshot_dates(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct `cutoff_date` values in `snapshots`."""
    return df.withColumn(
        "cutoff_date", F.explode(_snapshot_date_array(snapshots).scalar())
    )


def snapshot_cells(snapshots: DataFrame) -> DataFrame:
    """Sum the measures by `cutoff_date` and `cell`, a struct of the dimension columns."""
    return grouped_totals(packed(snapshots, CELL_KEY, "cell"), ["cell", "cutoff_date"])


def cell_changes(snapshots: DataFrame) -> DataFrame:
    """Return the cells inserted, updated or deleted by each snapshot, with old and new totals."""
    current_sums = F.col("sums")
    previous_sums = F.col("sums_before")
    upsert_event = F.struct(
        "cutoff_date",
        "previous_date",
        F.when(previous_sums.isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        previous_sums.alias("old"),
        current_sums.alias("new"),
    )
    delete_event = F.struct(
        F.col("next_date").alias("cutoff_date"),
        F.col("cutoff_date").alias("previous_date"),
        F.lit("delete").alias("change_type"),
        current_sums.alias("old"),
        F.col("sums_after").alias("new"),
    )
    is_upserted = F.col("previous_date").isNotNull() & ~current_sums.eqNullSafe(
        previous_sums
    )
    is_deleted_next = F.col("next_date").isNotNull() & F.col("sums_after").isNull()
    changes = F.array(
        F.when(is_upserted, upsert_event), F.when(is_deleted_next, delete_event)
    )
    return (
        _cells_with_adjacent_sums(snapshots)
        .filter(is_upserted | is_deleted_next)
        .select("cell", F.explode(changes).alias("change"))
        .filter(F.col("change").isNotNull())
        .select(
            "change.cutoff_date",
            "change.previous_date",
            "cell.*",
            "change.change_type",
            *(
                F.col(f"change.{s}.{m}").alias(f"{s}_{m}")
                for s in ("old", "new")
                for m in MEASURES
            ),
        )
    )


def cell_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per cell and run of consecutive snapshots with equal totals.

    `valid_from` is inclusive; `valid_to` is exclusive and null for the current version. Only the
    first and last rows of each run are kept, so the first can read its end date with `lead`.
    """
    is_version_start = ~F.col("sums").eqNullSafe(F.col("sums_before"))
    is_version_end = ~F.col("sums").eqNullSafe(F.col("sums_after"))
    valid_to = F.when(is_version_end, F.col("next_date")).otherwise(
        F.lead("next_date").over(_cell_timeline_window())
    )
    return (
        _cells_with_adjacent_sums(snapshots)
        .filter(is_version_start | is_version_end)
        .withColumn("valid_to", valid_to)
        .filter(is_version_start)
        .select(
            "cell.*", F.col("cutoff_date").alias("valid_from"), "valid_to", "sums.*"
        )
    )


def cells_as_of(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the `cell_versions` rows valid on `as_of`, i.e. the latest snapshot up to that date."""
    is_unexpired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return versions.filter((F.col("valid_from") <= as_of) & is_unexpired)


def next_cell_versions(
    versions: DataFrame, snapshot: DataFrame, cutoff_date: date
) -> DataFrame:
    """Apply the snapshot for `cutoff_date` and return the unchanged, closed and new versions."""
    active = packed(
        cells_as_of(versions, cutoff_date - timedelta(days=1)), CELL_KEY, "cell"
    ).drop("valid_to")
    incoming = snapshot_cells(snapshot).withColumnRenamed("cutoff_date", "valid_from")
    is_expired = F.max("valid_from") < cutoff_date
    return (
        union_tables([active, incoming])
        .groupBy("cell", *MEASURES)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(is_expired, cutoff_date).alias("valid_to"),
        )
        .select("cell.*", "valid_from", "valid_to", *MEASURES)
    )


def latest_cells(snapshots: DataFrame, summed: bool = False) -> DataFrame:
    """Return each cell's totals from the latest snapshot that contains it.

    The input may include earlier output in place of its source rows without changing the result.
    Set `summed` if all rows are pre-aggregated in this way, to skip the scan for hot cells.
    """
    hot_cell_hashes = [] if summed else _find_hot_cells(_sample_cell_counts(snapshots))
    is_last = F.lead("cell_hash").over(_cell_timeline_window()).isNull()
    cells = _with_snapshot_sums(snapshots, hot_cell_hashes).withColumn(
        "is_last", is_last
    )
    return cells.filter("is_last").select("cell.*", "cutoff_date", *MEASURES)


def merge_cells(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert `snapshot` into `current`, returning one row per cell with the outcome in `action`."""
    sides = {
        side: packed(df, CELL_KEY, "cell").select(
            "cell", *MEASURES, F.lit(1).alias("rows")
        )
        for side, df in (("old", current), ("new", snapshot))
    }
    old, new = (
        F.struct(*(F.col(f"{side}_{m}").alias(m) for m in MEASURES)) for side in sides
    )
    is_missing_from_snapshot = F.col("new_rows").isNull()
    action = (
        F.when(is_missing_from_snapshot, "kept")
        .when(F.col("old_rows").isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_sums = F.when(is_missing_from_snapshot, old).otherwise(new)
    return align_totals(sides, ["cell"]).select(
        "cell.*",
        *(merged_sums[name].alias(name) for name in MEASURES),
        action.alias("action"),
    )


def new_lending(snapshots: DataFrame) -> DataFrame:
    """Return year-to-date totals by snapshot and province, with deltas from the previous snapshot.

    The facts have no daily grain, so these deltas are the only measure of daily lending. They can
    be negative after a correction. A province missing from a snapshot counts as 0 for that date.
    """
    cutoff_date = F.col("cutoff_date")
    ytd_totals = materialize(
        grouped_totals(_year_to_date(snapshots), [cutoff_date, or_blank("province")])
    )
    date_spine = cross_join_snapshot_dates(
        ytd_totals.select("province").distinct(), ytd_totals
    )
    year_window = Window.partitionBy("province", F.year(cutoff_date)).orderBy(
        cutoff_date
    )
    days_covered = F.coalesce(
        F.datediff(cutoff_date, F.lag(cutoff_date).over(year_window)),
        F.dayofyear(cutoff_date),
    )

    def compute_delta(measure: str) -> Column:
        return F.zeroifnull(measure) - F.zeroifnull(F.lag(measure).over(year_window))

    return date_spine.join(ytd_totals, ["cutoff_date", "province"], "left").select(
        "cutoff_date",
        "province",
        days_covered.alias("days_covered"),
        F.zeroifnull("borrowers").alias("ytd_borrowers"),
        F.zeroifnull("disbursed").alias("ytd_disbursed"),
        compute_delta("borrowers").alias("new_borrowers"),
        compute_delta("disbursed").cast(AMOUNT_TOTAL).alias("new_disbursed"),
    )


def month_completeness(snapshots: DataFrame) -> DataFrame:
    """Compare each lender's monthly borrowers at every cutoff with the year's latest snapshot."""
    cutoff_date = F.col("cutoff_date")
    monthly_totals = materialize(
        _year_to_date(snapshots)
        .filter(has_valid_month())
        .groupBy(or_blank("distributor"), *MONTH_KEY, cutoff_date)
        .agg(F.zeroifnull(F.sum("borrowers")).alias("borrowers"))
    )
    latest_cutoffs = monthly_totals.groupBy("loan_year").agg(
        F.max(cutoff_date).alias("last_day")
    )
    latest_borrowers = F.max(
        F.when(cutoff_date == F.col("last_day"), F.col("borrowers"))
    )
    lender_month_window = Window.partitionBy("distributor", *MONTH_KEY)
    month_end = F.last_day(F.make_date(*MONTH_KEY, F.lit(1)))
    return (
        join_groups(monthly_totals, latest_cutoffs, "loan_year")
        .select(
            "distributor",
            *MONTH_KEY,
            cutoff_date,
            F.datediff(cutoff_date, month_end).alias("age_days"),
            "borrowers",
            F.zeroifnull(latest_borrowers.over(lender_month_window)).alias(
                "latest_borrowers"
            ),
        )
        .withColumn("completeness", safe_divide("borrowers", "latest_borrowers"))
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived snapshots as a change feed, for consumers that cannot do a full reload."""
    return cell_changes(
        extract_valid_facts(Warehouse(spark, data_dir).read(FEED_RECORDS))
    )


def daily_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new lending per province between consecutive archived snapshots."""
    return new_lending(
        extract_valid_facts(Warehouse(spark, data_dir).read(FEED_RECORDS))
    )


def late_reporting_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each lender takes to report a month in full."""
    return month_completeness(
        extract_valid_facts(Warehouse(spark, data_dir).read(FEED_RECORDS))
    )


def _cell_timeline_window() -> WindowSpec:
    """Return a window partitioned by cell and ordered by `cutoff_date`.

    The hash comes first because Spark's sort is fast only when the leading key distinguishes rows.
    """
    return Window.partitionBy("cell_hash", "cell").orderBy("cutoff_date")


def _with_snapshot_sums(
    snapshots: DataFrame, hot_cell_hashes: Sequence[int]
) -> DataFrame:
    """Return rows in `_cell_timeline_window` order, with totals per `cell` and `cutoff_date`.

    A snapshot has about one record per cell, so pre-aggregating would add a shuffle without
    reducing the data. Instead, rows are repartitioned once by cell and summed using the sort the
    windows already need. Only cells in `hot_cell_hashes` are pre-aggregated, to avoid task skew.
    """
    is_hot = F.xxhash64(*CELL_KEY).isin(hot_cell_hashes)
    non_hot_rows = packed(snapshots.filter(~is_hot), CELL_KEY, "cell")
    hot_totals = snapshot_cells(snapshots.filter(is_hot))
    combined = union_tables(
        [hot_totals, non_hot_rows.select(hot_totals.columns)]
    ).repartition("cell")
    same_date_window = _cell_timeline_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return combined.withColumn("cell_hash", F.xxhash64("cell")).withColumns(
        {
            "borrowers": F.sum("borrowers").over(same_date_window),
            "disbursed": F.sum("disbursed").over(same_date_window).cast(AMOUNT_TOTAL),
        }
    )


def _sample_cell_counts(snapshots: DataFrame) -> DataFrame:
    """Count rows by `cutoff_date` and `cell_hash`, which is null outside a small random sample."""
    cell_hash = F.when(F.rand(seed=0) < _SAMPLE_FRACTION, F.xxhash64(*CELL_KEY))
    return (
        snapshots.withColumn("cell_hash", cell_hash)
        .groupBy("cutoff_date", "cell_hash")
        .count()
    )


def _find_hot_cells(sample_counts: DataFrame) -> list[int]:
    """Return the hashes of cells that `_sample_cell_counts` shows to be hot on at least one date.

    These affect only the query plan, never the result. The list is capped at the largest cells, a
    few per shuffle partition; any other cell accounts for a small fraction of a task's rows.
    """
    hot_cells = sample_counts.dropna(subset="cell_hash").filter(
        F.col("count") >= _HOT_CELL_MIN_SAMPLES
    )
    ranked_cells = (
        hot_cells.groupBy("cell_hash")
        .agg(F.sum("count").alias("rows"))
        .orderBy(F.desc("rows"))
    )
    max_hot_cells = _HOT_CELLS_PER_TASK * shuffle_partitions(sample_counts.sparkSession)
    return [row.cell_hash for row in ranked_cells.take(max_hot_cells)]


def _snapshot_date_array(snapshots: DataFrame) -> DataFrame:
    """Return a single row with a sorted array of snapshot dates, bounded at one entry per day."""
    distinct_dates = snapshots.select("cutoff_date").distinct()
    return distinct_dates.agg(
        F.sort_array(F.collect_list("cutoff_date")).alias("dates")
    )


def _year_to_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("loan_year") == F.year("cutoff_date"))


def _cells_with_adjacent_sums(snapshots: DataFrame) -> DataFrame:
    """Return each cell's `sums` per snapshot, with those of adjacent snapshots (null if absent).

    The sample counts cover every row's date, so one scan yields both the calendar and the hot cells.
    """
    sample_counts = materialize(_sample_cell_counts(snapshots))
    calendar = materialize(snapshot_calendar(sample_counts))
    timeline_window = _cell_timeline_window()
    is_first_of_date = F.row_number().over(timeline_window) == F.rank().over(
        timeline_window
    )
    cells = (
        _with_snapshot_sums(snapshots, _find_hot_cells(sample_counts))
        .withColumns(
            {"sums": F.struct(*MEASURES), "is_first_of_date": is_first_of_date}
        )
        .filter("is_first_of_date")
        .join(broadcast_if_small(calendar), "cutoff_date")
    )

    def get_adjacent_sums(
        offset_fn: Callable[[str], Column], date_column: str
    ) -> Column:
        is_adjacent = offset_fn("cutoff_date").over(timeline_window) == F.col(
            date_column
        )
        return F.when(is_adjacent, offset_fn("sums").over(timeline_window))

    return cells.withColumns(
        {
            "sums_before": get_adjacent_sums(F.lag, "previous_date"),
            "sums_after": get_adjacent_sums(F.lead, "next_date"),
        }
    )
