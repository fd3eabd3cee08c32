"""Reconcile the dashboard with the facts: drift, collapsed subtotals and unmatched provinces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import amount_sum
from lendlens.functions.text import folded, known
from lendlens.operators.scopes import aggregate_by_scope, filter_by_scope
from lendlens.operators.spelling import fuzzy_join
from lendlens.operators.totals import (
    TABLE_NO,
    counted_totals,
    grouped_totals,
    merge_partials,
    merged_totals,
    union_with_table_no,
)
from lendlens.period import ALL_YEARS, Scope, parse_scope
from lendlens.plans.charts import ALL_CHARTS, LIVE_CHARTS, SLICE_KEY, label_subtotals
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Facts, Warehouse
from lendlens.tables import CHARTS, COORDINATES, MEASURES, PROVINCE_MAP


def compute_drift(
    stored_df: DataFrame, fresh_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join stored and recomputed rows, returning both sets of measures and a `status`.

    The status is `'missing'` if the row is not stored, `'orphan'` if it has no matching facts,
    `'current'` if the measures are equal, and `'stale'` otherwise.
    """
    sides = {"stored": stored_df, "fresh": fresh_df}
    old_df, new_df = (
        df.select(*keys, F.struct(*MEASURES).alias(side)) for side, df in sides.items()
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "orphan")
        .when(F.col("stored") == F.col("fresh"), "current")
        .otherwise("stale")
    )
    return old_df.join(new_df, list(keys), "full").select(
        *keys,
        status.alias("status"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for side in sides
            for name in MEASURES
        ),
    )


def compute_chart_drift(
    charts_df: DataFrame, facts: Sequence[DataFrame], scope: Scope
) -> DataFrame:
    """Compare the five live charts with the facts for one scope. See `compute_drift`."""
    totals_df = union_with_table_no(
        [grouped_totals(filter_by_scope(df, scope), LIVE_CHARTS) for df in facts]
    )
    fresh_df = merge_partials(
        [label_subtotals(totals_df, LIVE_CHARTS, [TABLE_NO])], SLICE_KEY
    )
    is_displayed = (F.col("scope") == parse_scope(scope)) & F.col("chart_type").isin(
        *LIVE_CHARTS
    )
    return compute_drift(charts_df.filter(is_displayed), fresh_df, SLICE_KEY)


def find_collapsed_subtotals(
    facts: Facts, dims: Sequence[str] = ("province", *ALL_CHARTS)
) -> DataFrame:
    """Find labels, per scope, whose subtotal is identical in both tables and gets deduplicated."""
    totals_df = union_with_table_no(
        [counted_totals(df, ["loan_year", *dims]) for df in facts]
    )
    yearly_df = label_subtotals(
        totals_df, dims, [TABLE_NO, "loan_year"], ["row_count", *MEASURES]
    )
    row_counts = [
        F.max(F.when(F.col(TABLE_NO) == table_no, F.col("row_count"))).alias(
            f"{side}_rows"
        )
        for table_no, side in enumerate(facts._fields)
    ]
    return (
        aggregate_by_scope(yearly_df, [TABLE_NO, *SLICE_KEY])
        .groupBy("scope", F.col("chart_type").alias("dimension"), "label", *MEASURES)
        .agg(
            *row_counts,
            *(F.col(name).alias(f"shown_{name}") for name in MEASURES),
            F.sum("borrowers").alias("plain_borrowers"),
            amount_sum("disbursed").alias("plain_disbursed"),
        )
        .dropna(subset=["history_rows", "current_rows"])
        .drop(*MEASURES)
    )


def find_unmatched_provinces(
    facts_df: DataFrame, coordinates_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return provinces missing from the coordinates table, with totals and the closest name."""
    names_df = coordinates_df.select("name")
    # An anti join would be pushed below the aggregation and run against every fact row.
    unmatched_df = materialize(
        counted_totals(facts_df.filter(known("province")), ["province"])
        .join(names_df, F.col("province") == F.col("name"), "left")
        .filter(F.col("name").isNull())
        .drop("name")
    )
    matches_df = fuzzy_join(
        unmatched_df.select("province", folded("province").alias("spelling")),
        "spelling",
        names_df.withColumn("listed", folded("name")),
        "listed",
        max_edits,
    )
    closest_df = matches_df.groupBy("province").agg(
        F.min(F.struct("distance", "name")).alias("closest")
    )
    return unmatched_df.join(closest_df, "province", "left").select(
        *unmatched_df.columns,
        F.col("closest.name").alias("suggested_name"),
        "closest.distance",
    )


def chart_drift_audit(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_YEARS
) -> DataFrame:
    """Reconcile the stored charts with the facts."""
    warehouse = Warehouse(spark, data_dir)
    return compute_chart_drift(warehouse.read(CHARTS), warehouse.facts(), scope)


def map_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored map with the facts. Refreshes never delete orphaned map rows."""
    warehouse = Warehouse(spark, data_dir)
    fresh_df = merged_totals(warehouse.facts(), ["province"])
    return compute_drift(warehouse.read(PROVINCE_MAP), fresh_df, ["province"])


def subtotal_collapse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the map and charts undercount compared with a plain sum of both fact tables."""
    return find_collapsed_subtotals(Warehouse(spark, data_dir).facts())


def coordinate_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lending totals for provinces without coordinates, with suggested name corrections."""
    warehouse = Warehouse(spark, data_dir)
    return find_unmatched_provinces(warehouse.all_facts(), warehouse.read(COORDINATES))
