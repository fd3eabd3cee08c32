"""High-cardinality aggregation of a large fact table, where nearly every cell has a single row.

Spark's partial aggregation before the shuffle saves nothing here: each task's hash table exceeds
its memory and spills, on both the map and the reduce side. This module therefore repartitions
first, using narrow rows and a partition count based on the table size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.operators.totals import grouped_totals, packed, union_tables
from lendlens.sources.scratch import materialize
from lendlens.tables import CELL_KEY, LABELS, MEASURES

ROWS_PER_TASK = 1_000_000
CODEBOOK_BYTES = 16 * 2**20

# The number of intermediaries grows with the table, so their names are not dictionary-encoded.
_ENCODED_COLUMNS = tuple(name for name in LABELS if name != "linkage")
_ENTRY_BYTES = 32
_SAMPLES_PER_TASK = 200
_HOT_CELL_FRACTION = 0.1


def cell_totals(
    facts: DataFrame,
    measures: Sequence[str] = MEASURES,
    rows_per_task: int = ROWS_PER_TASK,
    codebook_bytes: int = CODEBOOK_BYTES,
) -> DataFrame:
    """Sum `measures` per cell of a materialized table. Key comparison is exact and null-safe.

    Labels are dictionary-encoded for the shuffle if the codebook fits in `codebook_bytes`. Hot
    cells are pre-aggregated map-side to avoid skew. Neither optimization changes the result.
    """
    facts = facts.select(*CELL_KEY, *measures)
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(facts.count() / rows_per_task))

    def shuffle_and_sum(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in measures]
        return grouped_totals(df.repartition(num_partitions, *keys), keys, measures)

    is_hot = _is_hot_cell(facts, rows_per_task)
    hot_totals = grouped_totals(
        packed(facts.filter(is_hot), CELL_KEY, "cell"), ["cell"], measures
    )
    cold_rows = facts.filter(~is_hot)
    codebook = _build_codebook(facts, codebook_bytes)
    cold_totals = (
        codebook.decode(shuffle_and_sum(codebook.encode(cold_rows)))
        if codebook
        else shuffle_and_sum(cold_rows)
    )
    return union_tables([hot_totals.select("cell.*", *measures), cold_totals])


class _Codebook:
    """Dictionary encoding of labels, bit-packed into 64-bit columns. Code 0 represents null."""

    def __init__(self, labels: DataFrame, count: int):
        code = F.monotonically_increasing_id() + 1
        self._codes = F.broadcast(
            materialize(labels.coalesce(1).withColumn("code", code))
        )
        self._bits = max(count.bit_length(), 1)
        codes_per_column = 63 // self._bits
        self._places = {
            name: (f"codes_{i // codes_per_column}", i % codes_per_column * self._bits)
            for i, name in enumerate(_ENCODED_COLUMNS)
        }
        self._columns = sorted({column for column, _ in self._places.values()})

    def encode(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(dict.fromkeys(self._columns, F.lit(0)))
        for name, (column, shift) in self._places.items():
            df = df.join(self._codes.toDF(name, "code"), name, "left")
            code = F.shiftleft(F.coalesce("code", F.lit(0)), shift)
            df = df.withColumn(column, F.col(column) + code).drop(name, "code")
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        for name, (column, shift) in self._places.items():
            df = df.withColumn("code", F.shiftright(column, shift) % 2**self._bits)
            df = df.join(self._codes.toDF(name, "code"), "code", "left").drop("code")
        return df.drop(*self._columns)


def _build_codebook(facts: DataFrame, max_bytes: int) -> _Codebook | None:
    """Build a codebook of all distinct labels, or return None if it is too large to broadcast."""
    all_labels = facts.select(F.explode(F.array(*_ENCODED_COLUMNS)).alias("label"))
    labels = materialize(all_labels.dropna().distinct())
    count, size = labels.agg(
        F.count("*"), F.sum(F.octet_length("label") + _ENTRY_BYTES)
    ).first()
    return _Codebook(labels, count) if (size or 0) <= max_bytes else None


def _is_hot_cell(facts: DataFrame, rows_per_task: int) -> Column:
    """Return a predicate for cells estimated, by sampling, to hold at least 10% of a task's rows.

    Only the hashes of those cells are collected to the driver, at most about ten per task.
    """
    cell_hash = F.xxhash64(*CELL_KEY)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample_counts = (
        facts.sample(fraction, seed=0).groupBy(cell_hash.alias("cell")).count()
    )
    hot_cells = sample_counts.filter(
        F.col("count") >= _HOT_CELL_FRACTION * rows_per_task * fraction
    )
    return cell_hash.isin([row.cell for row in hot_cells.collect()])
