"""Iterative proportional fitting of a sparse table to row and column margins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.session import shuffle_partitions
from lendlens.sources.scratch import cached, materialize

BROADCAST_COLUMNS = 1_000_000

_SWEEPS_PER_CHECKPOINT = 4
_MIN_CELLS_PER_TASK = 20_000


def fit_margins(
    cells: DataFrame,
    weight_col: str,
    row_margins: DataFrame,
    column_margins: DataFrame,
    num_iterations: int,
    broadcast_columns: int = BROADCAST_COLUMNS,
) -> DataFrame:
    """Return the cells that have both margins, with their `fitted` weight after `num_iterations`.

    Each margin table has a join key, named as in `cells`, followed by a positive total. Each
    iteration (sweep) scales every row to its margin and then every column to its margin.

    The cells are never rewritten: an iteration only updates one scaling factor per column. Cells
    are shuffled once, by row key, and a row has at most one cell per column. The factors take 16
    bytes per column and are broadcast for up to `broadcast_columns` columns. Above that threshold,
    every iteration shuffles.
    """
    if num_iterations < 1:
        raise ValueError("fitting takes at least one sweep")
    row_key = row_margins.columns[0]
    column_key = column_margins.columns[0]
    columns = column_margins.toDF(column_key, "column_margin")
    columns = materialize(
        columns.withColumn("column_id", F.monotonically_increasing_id())
    )
    join_hint = "broadcast" if columns.count() <= broadcast_columns else "merge"
    with_margins = cells.join(row_margins.toDF(row_key, "row_margin"), row_key).join(
        columns, column_key
    )

    row_total = F.sum(F.col(weight_col) * F.col("factor")).over(
        Window.partitionBy(row_key)
    )
    row_scaled = F.col("row_margin") / row_total * F.col(weight_col)
    column_factor = (F.max("column_margin") / F.sum("row_scaled")).alias("factor")

    def scale_rows(df: DataFrame, factors: DataFrame) -> DataFrame:
        return df.join(factors.hint(join_hint), "column_id").withColumn(
            "row_scaled", row_scaled
        )

    def compute_column_factors(df: DataFrame) -> DataFrame:
        return df.groupBy("column_id").agg(column_factor)

    factors = columns.select("column_id", F.lit(1.0).alias("factor"))
    with cached(_cluster_by_row(materialize(with_margins), row_key)) as cached_cells:
        for remaining_iterations in range(num_iterations - 1, 0, -1):
            factors = compute_column_factors(scale_rows(cached_cells, factors))
            if remaining_iterations % _SWEEPS_PER_CHECKPOINT == 0:
                factors = materialize(factors)
        scaled_cells = materialize(scale_rows(cached_cells, factors).drop("factor"))
    fitted = scaled_cells.join(
        compute_column_factors(scaled_cells).hint(join_hint), "column_id"
    )
    return fitted.select(
        *cells.columns, (F.col("row_scaled") * F.col("factor")).alias("fitted")
    )


def _cluster_by_row(cells: DataFrame, row_key: str) -> DataFrame:
    """Repartition and sort the cells by `row_key`.

    The partition count is set explicitly because Spark does not coalesce cached partitions.
    """
    max_partitions = shuffle_partitions(cells.sparkSession)
    num_partitions = min(max_partitions, 2 + cells.count() // _MIN_CELLS_PER_TASK)
    return cells.repartition(num_partitions, row_key).sortWithinPartitions(row_key)
