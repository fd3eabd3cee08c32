"""Label aggregation across multiple columns, and label spelling normalization."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.text import folded, label_with_max_weight
from lendlens.operators.joins import join_groups
from lendlens.operators.totals import grouped_totals
from lendlens.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 48


def totals_per_label(
    df: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    name_as: str = "column_name",
) -> DataFrame:
    """Unpivot `columns` and sum `measures` per `by`, column and `label`, in one scan and shuffle.

    Null is treated as a separate label. The aggregation groups by column index, which is cheaper
    than grouping by column name.
    """
    unpivot_expr = f"posexplode(array({', '.join(columns)})) AS (column_no, label)"
    unpivoted = df.selectExpr(*by, unpivot_expr, *measures)
    totals = grouped_totals(unpivoted, [*by, "column_no", "label"], measures)
    name_expr = f"array({', '.join(map(repr, columns))})[column_no] AS {name_as}"
    return totals.selectExpr(*by, name_expr, "label", *measures)


def label_counts(
    df: DataFrame, columns: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and the sums of `measures` per `column_name` and `label`."""
    with_count = df.withColumn("row_count", F.lit(1))
    return totals_per_label(with_count, columns, ["row_count", *measures])


def spelling_corrections(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each variant `raw_label` to its most frequent spelling, the `standard_label`.

    Variants are labels with the same normalized text. Only distinct labels are normalized, and
    those that normalize to an empty string are skipped.
    """
    spellings = materialize(
        label_counts(facts, columns, ["borrowers"]).withColumn(
            "folded", folded("label")
        )
    ).filter(F.col("folded") != "")
    group_keys = ["column_name", "folded"]
    standard_labels = spellings.groupBy(group_keys).agg(
        label_with_max_weight("label", "row_count").alias("standard_label")
    )
    return (
        join_groups(spellings, standard_labels, group_keys)
        .filter(F.col("label") != F.col("standard_label"))
        .withColumnRenamed("label", "raw_label")
        .select("column_name", "raw_label", "standard_label", "row_count", "borrowers")
    )


def relabel(
    corrections: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that applies stored `spelling_corrections` to a DataFrame.

    The size of each column's lookup table is estimated first. Those within `broadcast_bytes` are
    broadcast to avoid a shuffle; larger ones use a sort-merge join, where adaptive query execution
    handles skewed labels.
    """
    row_bytes = (
        F.octet_length("raw_label")
        + F.octet_length("standard_label")
        + _ROW_OVERHEAD_BYTES
    )
    lookup_sizes = sorted(
        corrections.groupBy("column_name").agg(F.sum(row_bytes)).collect()
    )

    def apply_corrections(df: DataFrame) -> DataFrame:
        joined, corrected_cols = df, {}
        for name, size in lookup_sizes:
            lookup = corrections.filter(F.col("column_name") == name).select(
                F.col("raw_label").alias(f"raw_{name}"),
                F.col("standard_label").alias(f"standard_{name}"),
            )
            lookup = (
                F.broadcast(lookup) if size <= broadcast_bytes else lookup.hint("merge")
            )
            joined = joined.join(lookup, F.col(name) == F.col(f"raw_{name}"), "left")
            corrected_cols[name] = F.coalesce(f"standard_{name}", name)
        return joined.withColumns(corrected_cols).select(*df.columns)

    return apply_corrections
