"""Fact table audits: duplicate rows, dirty labels, hierarchy conflicts and unit errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import amount_sum, safe_divide
from lendlens.functions.dates import has_valid_month
from lendlens.functions.text import label_with_max_weight, known
from lendlens.operators.joins import broadcast_if_small, filter_to_matching_months
from lendlens.operators.labels import label_counts
from lendlens.operators.totals import packed, union_tables, align_totals
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Facts, Warehouse
from lendlens.tables import FACT_COLUMNS, FACT_TABLES, LABELS, MONTH_KEY

# Maps each child dimension to its parent. A child value should have exactly one parent value.
HIERARCHIES = {"district": "province", "sector": "sector_group"}


def measure_overlap(facts: Facts) -> DataFrame:
    """Return per-table counts and their overlap for each month present in both fact tables.

    A row that occurs m times in one table and n times in the other counts as min(m, n) shared
    rows. History rows are shuffled only for months that are also in the current table.
    """
    filtered_facts = facts._replace(history=filter_to_matching_months(*facts))
    sides = {
        side: packed(df, FACT_COLUMNS, "fact").withColumn("rows", F.lit(1))
        for side, df in filtered_facts._asdict().items()
    }
    counts_df = align_totals(sides, ["fact"]).select("*", "fact.*")
    row_counts = {side: F.zeroifnull(f"{side}_rows") for side in sides}
    shared_count = F.least(*row_counts.values())
    borrowers = F.zeroifnull("borrowers")
    return (
        counts_df.groupBy(*MONTH_KEY)
        .agg(
            *(F.sum(count).alias(f"{side}_rows") for side, count in row_counts.items()),
            *(
                F.sum(count * borrowers).alias(f"{side}_borrowers")
                for side, count in row_counts.items()
            ),
            F.sum(shared_count).alias("shared_rows"),
            F.sum(shared_count * borrowers).alias("shared_borrowers"),
            amount_sum(shared_count * F.zeroifnull("disbursed")).alias(
                "shared_disbursed"
            ),
        )
        .filter(F.col("history_rows") > 0)
    )


def profile_labels(df: DataFrame) -> DataFrame:
    """Profile each label column: null, blank and distinct counts, maximum length and mode."""
    label = F.col("label")
    row_count = F.col("row_count")
    return (
        label_counts(df, LABELS)
        .withColumn("label_rows", F.when(label.isNotNull(), row_count).otherwise(0))
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(label.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(label) == "", row_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(label).alias("distinct_values"),
            F.max(F.length(label)).alias("max_length"),
            label_with_max_weight("label", "label_rows").alias("top_value"),
            F.nullifzero(F.max("label_rows")).alias("top_rows"),
        )
    )


def find_hierarchy_conflicts(facts_df: DataFrame) -> DataFrame:
    """Return row counts and `YYYYMM` ranges per parent for each child with multiple parents.

    A child-parent pair that starts when another ends is a real reassignment; a rare one is a typo.
    """
    has_valid_date = F.col("loan_year").between(1, 9999) & has_valid_month()
    period = F.when(has_valid_date, F.col("loan_year") * 100 + F.col("loan_month"))
    pairs = [
        F.expr(f"struct('{child}' AS hierarchy, {child} AS child, {parent} AS parent)")
        for child, parent in HIERARCHIES.items()
    ]
    child_window = Window.partitionBy("hierarchy", "child")
    is_main = (
        F.row_number().over(child_window.orderBy(F.desc("row_count"), "parent")) == 1
    )
    return (
        facts_df.select(period.alias("period"), F.inline(F.array(*pairs)))
        .filter(known("child", "parent"))
        .groupBy("hierarchy", "child", "parent")
        .agg(
            F.count("*").alias("row_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .withColumns({"is_main": is_main, "parents": F.count("*").over(child_window)})
        .filter(F.col("parents") > 1)
        .drop("parents")
    )


def find_unit_errors(facts_df: DataFrame, factor: int = 100) -> DataFrame:
    """Return rows whose loan per borrower exceeds `factor` times their financing band's mean.

    `usual_loan` is the band's geometric mean, which is robust to a few such outliers. Rows with a
    null or `''` band are grouped together as one separate band.
    """
    is_positive = (F.col("borrowers") > 0) & (F.col("disbursed") > 0)
    loans_df = facts_df.filter(is_positive).withColumn(
        "band", F.coalesce("financing_band", F.lit(""))
    )
    loan_size = safe_divide("disbursed", "borrowers")
    band_means_df = loans_df.groupBy("band").agg(
        F.exp(F.avg(F.log(loan_size))).alias("usual_loan")
    )
    return (
        loans_df.join(broadcast_if_small(materialize(band_means_df)), "band")
        .select(
            *facts_df.columns,
            "usual_loan",
            (loan_size / F.col("usual_loan")).alias("times_usual"),
        )
        .filter(F.col("times_usual") > factor)
    )


def history_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lending that the dashboard double-counts because it is in both fact tables."""
    return measure_overlap(Warehouse(spark, data_dir).facts())


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twelve label columns of each non-empty fact table."""
    warehouse = Warehouse(spark, data_dir)
    return union_tables(
        [
            profile_labels(warehouse.read(table)).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table in FACT_TABLES
        ]
    )


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts reported under multiple provinces and sectors under multiple groups."""
    return find_hierarchy_conflicts(Warehouse(spark, data_dir).all_facts())


def unit_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose amount is probably in the wrong unit, inflating every total."""
    return find_unit_errors(Warehouse(spark, data_dir).all_facts())
