"""Reports on borrower demographics and loan sizes."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import safe_divide, widen_to_decimal
from lendlens.functions.text import or_blank
from lendlens.operators.quantiles import weighted_quantiles
from lendlens.operators.totals import counted_totals, grouped_totals, sums
from lendlens.plans.charts import ALL_CHARTS, LIVE_CHARTS
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import MEASURES, Table

FILTER_CUBE = Table("filter_cube")

FILTER_COLUMNS = ("loan_year", *LIVE_CHARTS)
TRAITS = ("sector_group", *ALL_CHARTS)


def filter_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of totals over every combination of the dashboard's filters and their values.

    `filters_used` has a `1` for each filter in the grouping set, in `FILTER_COLUMNS` order. Facts
    are pre-aggregated by all filters, so only those totals are expanded into the 64 grouping sets.
    """
    base_totals = counted_totals(facts, ["loan_year", *map(or_blank, LIVE_CHARTS)])
    filter_mask = F.concat(
        *((1 - F.grouping(name)).cast("string") for name in FILTER_COLUMNS)
    )
    measure_columns = ["row_count", *MEASURES]
    cube = base_totals.cube(*FILTER_COLUMNS).agg(
        filter_mask.alias("filters_used"), *sums(base_totals, measure_columns)
    )
    return cube.select("filters_used", *FILTER_COLUMNS, *measure_columns)


def store_filter_cube(warehouse: Warehouse) -> None:
    """Write the cube to a serving table so that charts can be cross-filtered without Spark."""
    warehouse.replace(FILTER_CUBE, filter_cube(warehouse.all_facts()))


def compute_loan_size_stats(facts: DataFrame) -> DataFrame:
    """Compute the exact mean, p10, p50 and p90 of the loan per borrower, weighted by borrowers."""
    group_keys = ["loan_year", "scheme", "gender"]
    is_valid_loan = (
        (F.col("borrowers") > 0)
        & (F.col("disbursed") > 0)
        & F.col("loan_year").isNotNull()
    )
    loan_size = safe_divide("disbursed", "borrowers")
    loans = facts.filter(is_valid_loan).select(
        "loan_year",
        or_blank("scheme"),
        or_blank("gender"),
        *MEASURES,
        loan_size.alias("size"),
    )
    quantiles = weighted_quantiles(
        loans, group_keys, "size", "borrowers", (10, 50, 90), ["disbursed"]
    )
    mean_loan = loan_size.alias("mean_loan")
    return quantiles.select(*group_keys, "borrowers", mean_loan, "p10", "p50", "p90")


def frequent_profiles(
    facts: DataFrame, traits: Sequence[str] = TRAITS, min_support_pct: int = 1
) -> DataFrame:
    """Find frequent itemsets of traits shared by at least `min_support_pct` percent of borrowers.

    `lift` is the ratio of an itemset's support to that expected if its traits were independent.
    Facts are pre-aggregated by trait combination before any subsets are generated.
    """
    columns = sorted(traits)
    facts_with_borrowers = facts.filter(F.col("borrowers") > 0)
    combinations = materialize(
        grouped_totals(
            facts_with_borrowers, list(map(or_blank, columns)), ["borrowers"]
        )
    )
    items_sql = ", ".join(f"'{name}=' || {name}" for name in columns)
    frequent_itemsets = materialize(
        _subset_totals(combinations, columns)
        .withColumn("everyone", combinations.agg(F.sum("borrowers")).scalar())
        .filter(
            widen_to_decimal("borrowers") * 100
            >= widen_to_decimal("everyone") * min_support_pct
        )
        .selectExpr(
            f"array_compact(array({items_sql})) AS items", "borrowers", "everyone"
        )
    )
    profile_items = frequent_itemsets.select(
        F.array_join("items", "|").alias("profile"),
        F.size("items").alias("traits"),
        "borrowers",
        safe_divide("borrowers", "everyone").alias("support"),
        F.explode("items").alias("item"),
    )
    item_support = profile_items.filter(F.col("traits") == 1).select(
        "item", F.col("support").alias("alone")
    )
    return (
        profile_items.join(item_support, "item")
        .groupBy("profile", "traits", "borrowers", "support")
        .agg((F.col("support") / F.product("alone")).alias("lift"))
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write totals for every filter combination so that charts can be cross-filtered.

    Performs a dry run in a sandbox and returns the serving table.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    store_filter_cube(warehouse)
    return warehouse.read(FILTER_CUBE)


def loan_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of loan sizes by year, scheme and gender."""
    return compute_loan_size_stats(Warehouse(spark, data_dir).all_facts())


def frequent_borrower_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of borrower and loan traits that cover at least 1% of borrowers."""
    return frequent_profiles(Warehouse(spark, data_dir).all_facts())


def _subset_totals(combinations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum borrowers for every subset of each combination's non-blank labels; the rest are null.

    Each column doubles the row count (label included or excluded). Rows are also aggregated after
    each batch, so seven columns cause a fan-out of 16x and then 8x rather than 128x.
    """
    subsets = combinations
    for column_batch in batched(columns, 4):
        for name in column_batch:
            explode_sql = f"explode(if({name} <> '', array({name}, NULL), array(NULL)))"
            subsets = subsets.withColumn(name, F.expr(explode_sql))
        subsets = grouped_totals(subsets, columns, ["borrowers"])
    return subsets
