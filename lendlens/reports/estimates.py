"""Approximate queries that use sketches and samples to trade a small, known error for speed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import safe_divide, widen_to_decimal
from lendlens.functions.text import known, or_blank
from lendlens.operators.joins import join_groups
from lendlens.operators.totals import counted_totals, grouped_totals, union_tables
from lendlens.period import ALL_YEARS
from lendlens.plans.charts import LIVE_CHARTS, SLICE_KEY, label_subtotals
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import FACT_TABLES, OUTSTANDING, Table

OUTLET_SKETCHES = Table("outlet_sketches")

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000


def outlet_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of outlets (linkage and district pairs) per province and year."""
    sketch = F.hll_sketch_agg(F.xxhash64("linkage", "district"), _SKETCH_BITS)
    return (
        facts.filter(F.col("loan_year").isNotNull() & known("linkage", "district"))
        .groupBy(or_blank("province"), "loan_year")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def outlet_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct outlets per province and scope. `'all'` deduplicates across years."""
    scope = F.explode(F.array(F.col("loan_year").cast("string"), F.lit(ALL_YEARS)))
    return (
        sketches.withColumn("scope", scope)
        .groupBy("province", "scope")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("outlets"),
        )
    )


def balance_quantiles(
    outstanding: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of balance per active borrower over loan pools, by lender and province."""
    pools = outstanding.filter(
        (F.col("active_borrowers") > 0) & F.col("outstanding_disbursed").isNotNull()
    )
    balance = safe_divide("outstanding_disbursed", "active_borrowers")
    quantiles = F.percentile_approx(
        balance, [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return pools.groupBy(or_blank("distributor"), or_blank("province")).agg(
        F.count("*").alias("pools"),
        *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def heavy_linkages(facts: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Find heavy hitters: linkages with at least `min_share_pct` percent of a year's borrowers.

    The result is exact. Partial aggregation leaves each task with one row per year and linkage,
    which is cheap enough that a sketch would only add error.
    """
    valid_facts = facts.filter(
        (F.col("borrowers") > 0) & F.col("loan_year").isNotNull() & known("linkage")
    )
    linkage_totals = materialize(
        grouped_totals(valid_facts, ["loan_year", "linkage"], ["borrowers"])
    )
    year_totals = linkage_totals.groupBy("loan_year").agg(
        F.sum("borrowers").alias("year_borrowers")
    )
    is_heavy_hitter = (
        widen_to_decimal("borrowers") * 100
        >= widen_to_decimal("year_borrowers") * min_share_pct
    )
    return join_groups(linkage_totals, year_totals, "loan_year").filter(is_heavy_hitter)


def sample_facts(warehouse: Warehouse, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each fact row with probability `fraction`, treating duplicate rows independently.

    Sampling is based on a hash of the row's position in its file. Unlike `DataFrame.sample`, it
    selects the same rows regardless of how the files are split into tasks.
    """
    hash_threshold = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    row_id_columns = ["loan_year", "_metadata.file_name", "_metadata.row_index"]
    return union_tables(
        [
            scan.filter(
                F.xxhash64(F.lit(f"{seed} {table.name}"), *row_id_columns)
                < hash_threshold
            ).select(*table.schema.names)
            for table in FACT_TABLES
            for scan in warehouse.scans(table)
        ]
    )


def preview_charts(sample: DataFrame) -> DataFrame:
    """Return the sample row count and percentage of sampled borrowers for each chart and label."""
    facts_with_borrowers = sample.filter(F.col("borrowers") > 0)
    combinations = counted_totals(
        facts_with_borrowers, list(map(or_blank, LIVE_CHARTS)), ["borrowers"]
    )
    slices = materialize(
        label_subtotals(combinations, LIVE_CHARTS, (), ["row_count", "borrowers"])
    )
    chart_totals = slices.groupBy("chart_type").agg(F.sum("borrowers").alias("sampled"))
    share = (safe_divide("borrowers", "sampled") * 100).alias("share_estimate")
    sample_rows = F.col("row_count").alias("sample_rows")
    return join_groups(slices, chart_totals, "chart_type").select(
        *SLICE_KEY, sample_rows, share
    )


def approx_outlet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write outlet sketches to a sandbox and estimate every scope from the stored sketches alone."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    warehouse.replace(OUTLET_SKETCHES, outlet_sketches(warehouse.all_facts()))
    return outlet_reach(warehouse.read(OUTLET_SKETCHES))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 outstanding balance per borrower across loan pools."""
    return balance_quantiles(Warehouse(spark, data_dir).read(OUTSTANDING))


def approx_heavy_linkages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediaries that serve at least 1% of a year's borrowers."""
    return heavy_linkages(Warehouse(spark, data_dir).all_facts())


def sampled_chart_preview(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the five charts' shares from a deterministic sample of facts (10% by default)."""
    return preview_charts(sample_facts(Warehouse(spark, data_dir), fraction))
