"""Chart queries: borrowers, amount and share of borrowers for each label of a dimension.

All charts share one long-format schema, keyed by `chart_type` (the dimension name), `label` and
`scope`. Each fact table is scanned once, regardless of how many charts and scopes are requested.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.text import or_blank
from lendlens.operators.joins import filter_to_matching_months
from lendlens.operators.labels import totals_per_label
from lendlens.operators.merge import insert_missing, update_matched, upsert
from lendlens.operators.scopes import aggregate_by_scope, filter_by_scope
from lendlens.operators.totals import (
    TABLE_NO,
    MergeMode,
    grouped_totals,
    merged_shares,
    union_with_table_no,
    union_tables,
)
from lendlens.period import ALL_YEARS, RUN_YEAR, Scope, parse_scope
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import CHARTS, FACT_COLUMNS, MEASURES

LIVE_CHARTS = ("gender", "age_band", "tenor_band", "contract_type", "scheme")
ALL_CHARTS = (*LIVE_CHARTS, "financing_band")
UNCHARTED_DIMENSIONS = ("district", "sector_group", "sector", "distributor", "linkage")

SLICE_KEY = ("chart_type", "label")
CHART_KEY = (*SLICE_KEY, "scope")

Mode = Literal["update", "upsert", "seed"]
_WRITERS = {"update": update_matched, "upsert": upsert, "seed": insert_missing}


def combination_totals(
    facts: DataFrame, dims: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Reduce a fact table to the data needed to chart `dims`.

    The six chart dimensions have low combined cardinality, so they are pre-aggregated before being
    unpivoted. With other dimensions that would not shrink the table, so it is only projected.
    """
    if set(dims) <= set(ALL_CHARTS):
        return grouped_totals(facts, [*by, *dims])
    return facts.select(*by, *dims, *MEASURES)


def label_subtotals(
    df: DataFrame,
    dims: Sequence[str],
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum `measures` per `by`, `chart_type` and `label`, keeping null labels distinct from `''`."""
    return totals_per_label(df, dims, measures, by, name_as="chart_type")


def charts_for_scope(
    facts: Sequence[DataFrame],
    scope: Scope,
    dims: Sequence[str] = LIVE_CHARTS,
    merge: MergeMode = "distinct",
) -> DataFrame:
    """Build the charts for one scope. Shares are rounded to integers, so may not sum to 100."""
    combinations = union_with_table_no(
        [combination_totals(filter_by_scope(table, scope), dims) for table in facts]
    )
    return charts_from_combinations(combinations, scope, dims, merge)


def charts_from_combinations(
    combinations: DataFrame,
    scope: Scope,
    dims: Sequence[str] = LIVE_CHARTS,
    merge: MergeMode = "distinct",
) -> DataFrame:
    """Build the charts for one scope from its per-table `combination_totals`, tagged by `table_no`."""
    charts = merged_shares(
        label_subtotals(combinations, dims, [TABLE_NO]), ["chart_type"], "label", merge
    )
    return charts.withColumn("scope", F.lit(parse_scope(scope))).select(
        *CHARTS.schema.names
    )


def charts_for_every_scope(
    facts: Sequence[DataFrame],
    dims: Sequence[str] = ALL_CHARTS,
    merge: MergeMode = "distinct",
) -> DataFrame:
    """Build the charts for each year that has facts, and for all years combined."""
    combinations = union_with_table_no(
        [combination_totals(table, dims, ["loan_year"]) for table in facts]
    )
    yearly_totals = label_subtotals(combinations, dims, [TABLE_NO, "loan_year"])
    subtotals = aggregate_by_scope(yearly_totals, [TABLE_NO, *SLICE_KEY])
    charts = merged_shares(subtotals, ["scope", "chart_type"], "label", merge)
    return charts.select(*CHARTS.schema.names)


def to_chart_rows(totals: DataFrame, dim: str, scope: Scope) -> DataFrame:
    """Convert precomputed totals per `dim` to the charts' long format."""
    return totals.select(
        F.lit(dim).alias("chart_type"),
        or_blank(dim).alias("label"),
        F.lit(parse_scope(scope)).alias("scope"),
        *(name for name in totals.columns if name != dim),
    )


def refresh_charts(
    charts: DataFrame,
    facts: Sequence[DataFrame],
    scope: Scope,
    dims: Sequence[str] = LIVE_CHARTS,
    mode: Mode = "update",
) -> DataFrame:
    """Return the stored charts with one scope refreshed.

    `'update'` only updates existing rows, which preserves the dashboard's chosen categories.
    `'seed'` only inserts missing rows, and `'upsert'` does both.
    """
    if mode not in _WRITERS:
        raise ValueError(f"mode must be one of {', '.join(_WRITERS)}, not {mode!r}")
    return _WRITERS[mode](charts, charts_for_scope(facts, scope, dims), CHART_KEY)


def gender_chart(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Aggregate lending by borrower gender."""
    return charts_for_scope(Warehouse(spark, data_dir).facts(), scope, ["gender"])


def age_chart(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Aggregate lending by borrower age band."""
    return charts_for_scope(Warehouse(spark, data_dir).facts(), scope, ["age_band"])


def tenor_chart(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Aggregate lending by loan term."""
    return charts_for_scope(Warehouse(spark, data_dir).facts(), scope, ["tenor_band"])


def contract_chart(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Aggregate lending by contract type."""
    return charts_for_scope(
        Warehouse(spark, data_dir).facts(), scope, ["contract_type"]
    )


def scheme_chart(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Aggregate lending by scheme, such as group or individual loans."""
    return charts_for_scope(Warehouse(spark, data_dir).facts(), scope, ["scheme"])


def financing_chart(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Aggregate lending by loan size band."""
    return charts_for_scope(
        Warehouse(spark, data_dir).facts(), scope, ["financing_band"]
    )


def stored_dimension_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build charts in every scope for the fact dimensions that the dashboard omits."""
    return charts_for_every_scope(
        Warehouse(spark, data_dir).facts(), UNCHARTED_DIMENSIONS
    )


def overlap_free_charts(
    spark: SparkSession, data_dir: str, year: int = RUN_YEAR
) -> DataFrame:
    """Build the all-years charts without double counting rows or dropping identical subtotals.

    If the current facts contain `year`, they fully restate it and its history rows are excluded.
    In other years, a row occurring m times in one table and n in the other counts max(m, n) times.
    """
    history, current = Warehouse(spark, data_dir).facts()
    in_year = F.col("loan_year").eqNullSafe(year)
    restated = current.filter(in_year)
    late_arrivals = current.filter(~in_year)
    retained_history = history if restated.isEmpty() else history.filter(~in_year)
    current_only = _surplus_totals(
        late_arrivals, filter_to_matching_months(history, late_arrivals)
    )
    return charts_for_scope(
        [retained_history, restated, current_only], ALL_YEARS, merge="all"
    )


def _surplus_totals(facts: DataFrame, other: DataFrame) -> DataFrame:
    """Compute `facts` EXCEPT ALL `other`, collapsing duplicate rows and summing their measures."""
    signed_dfs = [
        df.withColumn("copies", F.lit(sign)) for df, sign in ((facts, 1), (other, -1))
    ]
    surplus = grouped_totals(union_tables(signed_dfs), FACT_COLUMNS, ["copies"]).filter(
        F.col("copies") > 0
    )
    return surplus.withColumns(
        {name: F.col(name) * F.col("copies") for name in MEASURES}
    )
