"""Gap filling and distributed running totals for ordered series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.totals import grouped_totals
from lendlens.sources.scratch import materialize


def fill_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, first: Column | int, last: int
) -> DataFrame:
    """Return one row per key and period from `first` to `last`, filling gaps with zeros.

    `df` must have at most one row per key and period, all within that range. Each row generates
    the missing periods that follow it, which avoids joining a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    start = F.when(F.lag(period_col).over(window).isNull(), first).otherwise(
        F.col(period_col)
    )
    stop = F.coalesce(F.lead(period_col).over(window) - 1, F.lit(last))
    measures = [name for name in df.columns if name not in (*keys, period_col)]
    is_original = F.col("slot") == F.col(period_col)
    return (
        df.withColumn("slots", F.sequence(start, stop))
        .withColumn("slot", F.explode("slots"))
        .select(
            *keys,
            *(
                F.zeroifnull(F.when(is_original, F.col(name))).alias(name)
                for name in measures
            ),
            F.col("slot").alias(period_col),
        )
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add running totals per key, ordered by `order_by`, without forcing a key into a single task.

    `sum_cols` maps each output column to its source column. Keys must be non-null and `order_by`
    must be unique within a key, so aggregate ties first. The rows are range-partitioned evenly,
    and each partition's running totals are offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("range_no")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped_totals(
        partitioned, [*keys, "range_no"], list(sum_cols.values())
    ).select(
        *keys,
        "range_no",
        *(
            F.zeroifnull(F.sum(source).over(offset_window)).alias(name)
            for name, source in sum_cols.items()
        ),
    )
    running_window = Window.partitionBy(*keys, "range_no").orderBy(order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        name: F.col(name) + F.sum(source).over(running_window)
        for name, source in sum_cols.items()
    }
    return (
        partitioned.join(offsets, [*keys, "range_no"])
        .withColumns(running_cols)
        .drop("range_no")
    )
