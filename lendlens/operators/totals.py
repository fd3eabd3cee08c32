"""Aggregation of fact tables and merging of their subtotals.

The dashboard aggregates each fact table separately and deduplicates identical subtotals across
tables, assuming they are the same lending stored twice. `merge="all"` skips the deduplication.
All sums ignore nulls and return null if there are no non-null values.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from lendlens.functions.arithmetic import amount_sum, round_percent, share_of_total
from lendlens.functions.text import or_blank
from lendlens.operators.joins import join_groups
from lendlens.sources.scratch import materialize
from lendlens.tables import MEASURES

MergeMode = Literal["distinct", "all"]

TABLE_NO = "table_no"


def union_tables(tables: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the tables by name, keeping duplicates. `fill_missing` allows missing columns."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), tables)


def union_with_table_no(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with its source table's index as `table_no`."""
    return union_tables(
        [table.withColumn(TABLE_NO, F.lit(n)) for n, table in enumerate(tables)]
    )


def packed(rows: DataFrame, columns: Sequence[str], struct_col: str) -> DataFrame:
    """Pack `columns` into a struct. Grouping by it is about twice as fast as by a dozen strings."""
    return rows.withColumn(struct_col, F.struct(*columns)).drop(*columns)


def sums(rows: DataFrame, measures: Sequence[str] = MEASURES) -> list[Column]:
    """Build a sum expression for each measure of `rows`, aliased to the measure's name."""
    decimal_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    }
    return [
        (amount_sum if name in decimal_cols else F.sum)(name).alias(name)
        for name in measures
    ]


def global_totals(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum `measures` over the whole table. Always returns exactly one row."""
    return rows.agg(*sums(rows, measures))


def grouped_totals(
    rows: DataFrame, keys: Sequence[Column | str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum `measures` per key. Null keys form their own group."""
    return rows.groupBy(*keys).agg(*sums(rows, measures))


def counted_totals(
    rows: DataFrame, keys: Sequence[Column | str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return `row_count` followed by the sums of `measures` for each key."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *sums(rows, measures)
    )


def union_partials(
    partials: Sequence[DataFrame], merge: MergeMode = "distinct"
) -> DataFrame:
    """Union the tables' subtotals, deduplicating on keys and both sums unless `merge="all"`."""
    if merge not in ("distinct", "all"):
        raise ValueError(f"merge must be 'distinct' or 'all', not {merge!r}")
    return (
        union_tables(partials).distinct()
        if merge == "distinct"
        else union_tables(partials)
    )


def merge_partials(
    partials: Sequence[DataFrame], keys: Sequence[str], merge: MergeMode = "distinct"
) -> DataFrame:
    """Merge the subtotals of several tables into one total per key.

    Null labels are combined with `''` only after deduplication. Both steps share one shuffle,
    which co-locates each key's few subtotals.
    """
    if not keys:
        return global_totals(union_partials(partials, merge))
    subtotals = union_tables(partials)
    string_cols = {
        field.name
        for field in subtotals.schema
        if isinstance(field.dataType, StringType)
    }
    output_keys = [or_blank(key) if key in string_cols else key for key in keys]
    repartitioned = subtotals.select(
        *output_keys, F.struct(*keys), *MEASURES
    ).repartition(*keys)
    return grouped_totals(union_partials([repartitioned], merge), keys)


def merged_totals(
    facts: Sequence[DataFrame], keys: Sequence[str] = (), merge: MergeMode = "distinct"
) -> DataFrame:
    """Sum each table per key and merge the subtotals. Returns one row if `keys` is empty."""
    return merge_partials([grouped_totals(table, keys) for table in facts], keys, merge)


def merged_shares(
    subtotals: DataFrame,
    group_keys: Sequence[str],
    label_col: str,
    merge: MergeMode = "distinct",
) -> DataFrame:
    """Merge totals per label and add `share_pct`, the label's share of its group's borrowers.

    `subtotals` has one row per `table_no`, group and label. A group's total is merged from the
    per-table totals. It is not the sum over its labels, which is smaller whenever an individual
    label's subtotal is deduplicated across tables. Both sides of the join reuse the same shuffle,
    so no table is scanned twice.
    """
    table_totals = grouped_totals(subtotals, [TABLE_NO, *group_keys])
    totals = merge_partials([table_totals], group_keys, merge).selectExpr(
        *group_keys, "borrowers AS total"
    )
    share = round_percent(share_of_total("borrowers", "total")).alias("share_pct")
    label_totals = merge_partials([subtotals], [*group_keys, label_col], merge)
    return join_groups(label_totals, totals, group_keys).select(
        *group_keys, label_col, *MEASURES, share
    )


def align_totals(sides: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum each side's non-key columns per key, naming the results `<side>_<column>`.

    Equivalent to a null-safe full outer join of the sides' totals, but uses a single shuffle.
    """
    prefixed_dfs = [
        df.withColumnsRenamed({c: f"{side}_{c}" for c in df.columns if c not in keys})
        for side, df in sides.items()
    ]
    unioned = union_tables(prefixed_dfs, fill_missing=True)
    return grouped_totals(
        unioned, keys, [name for name in unioned.columns if name not in keys]
    )


def preaggregate_facts(
    facts: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Materialize each fact table's totals in one scan, as a substitute for sums over `keys`."""
    materialized = materialize(
        union_with_table_no([grouped_totals(table, keys) for table in facts])
    )
    return [
        materialized.filter(f"{TABLE_NO} = {n}").drop(TABLE_NO)
        for n in range(len(facts))
    ]
