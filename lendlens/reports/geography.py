"""Geographic lending reports: the map drill-down and monthly trends by area."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import amount_sum, array_median, safe_divide
from lendlens.functions.dates import (
    has_valid_month,
    month_number,
    month_of,
    month_span,
    within_months,
    year_of,
)
from lendlens.functions.text import known, or_blank
from lendlens.operators.series import fill_periods
from lendlens.operators.totals import grouped_totals, union_tables, sums
from lendlens.period import FIRST_YEAR, LAST_MONTH_END
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import AMOUNT_TOTAL, AREA_KEY, MEASURES, MONTH_KEY


def rollup_by_geography(facts: DataFrame) -> DataFrame:
    """Roll up from linkage (`depth` 4) through district, province and year to the grand total (0).

    `parent_share` is a row's share of its parent's borrowers. The rollup covers only the levels
    above linkage, so the many linkage rows are not replicated for each level.
    """
    levels = ["loan_year", *AREA_KEY]
    leaf_totals = materialize(
        grouped_totals(facts, ["loan_year", *map(or_blank, (*AREA_KEY, "linkage"))])
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    subtotals = (
        grouped_totals(leaf_totals, levels)
        .rollup(*levels)
        .agg(depth.alias("depth"), *sums(leaf_totals))
    )
    hierarchy = union_tables(
        [leaf_totals.withColumn("depth", F.lit(len(levels) + 1)), subtotals],
        fill_missing=True,
    )

    def build_parent_key(parent_depth: Column) -> Column:
        key_fields = (
            F.when(parent_depth > i, F.col(name)).alias(name)
            for i, name in enumerate(levels)
        )
        return F.struct(parent_depth.alias("depth"), *key_fields).alias("parent")

    parents = subtotals.select(
        build_parent_key(F.col("depth")), F.col("borrowers").alias("parent_borrowers")
    )
    share = safe_divide("borrowers", "parent_borrowers").alias("parent_share")
    return (
        hierarchy.select("*", build_parent_key(F.col("depth") - 1))
        .join(parents, "parent", "left")
        .select("depth", *levels, "linkage", *MEASURES, share)
    )


def find_top_districts(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top districts by disbursement per province and year, with their province share."""
    group_keys = ["loan_year", "province"]
    valid_facts = facts.filter(F.col("loan_year").isNotNull() & known(*AREA_KEY))
    district_totals = materialize(
        grouped_totals(valid_facts, [*group_keys, "district"]).withColumns(
            {name: F.zeroifnull(name) for name in MEASURES}
        )
    )
    province_totals = district_totals.groupBy(group_keys).agg(
        amount_sum("disbursed").alias("province_disbursed")
    )
    rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(F.desc("disbursed"), "district")
    )
    share = safe_divide("disbursed", "province_disbursed").alias("province_share")
    return (
        district_totals.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(province_totals, group_keys)
        .select(*group_keys, "place", "district", *MEASURES, share)
    )


def province_trends(facts: DataFrame, first_year: int, last_day: date) -> DataFrame:
    """Return gap-filled monthly, YTD and rolling 12-month totals per province, with YoY growth."""
    first_month, last_month = month_span(first_year, last_day)
    monthly_totals = grouped_totals(
        facts.filter(within_months(first_month, last_month)),
        [or_blank("province"), month_number().alias("month")],
    )
    month = F.col("month")
    province_window = Window.partitionBy("province").orderBy(month)
    ytd_window = Window.partitionBy("province", year_of(month)).orderBy(month)
    rolling_window = province_window.rowsBetween(-11, Window.currentRow)
    prior_year_disbursed = F.lag("disbursed", 12).over(province_window)
    return fill_periods(
        monthly_totals, ["province"], "month", first_month, last_month
    ).select(
        "province",
        year_of(month).alias("loan_year"),
        month_of(month).alias("loan_month"),
        *MEASURES,
        F.sum("borrowers").over(ytd_window).alias("ytd_borrowers"),
        F.sum("disbursed").over(ytd_window).cast(AMOUNT_TOTAL).alias("ytd_disbursed"),
        F.sum("disbursed")
        .over(rolling_window)
        .cast(AMOUNT_TOTAL)
        .alias("rolling_disbursed"),
        safe_divide(
            F.col("disbursed") - prior_year_disbursed, prior_year_disbursed
        ).alias("yoy_growth"),
    )


def detect_monthly_anomalies(
    facts: DataFrame, min_months: int = 6, mad_threshold: int = 5
) -> DataFrame:
    """Find the months in which a district's disbursement is an outlier for that year.

    `usual` is the monthly median and `spread` is the median absolute deviation (MAD), so the
    baseline is robust to outliers. Both are exact and computed from at most 12 monthly totals.
    """
    has_valid_period = F.col("loan_year").isNotNull() & has_valid_month()
    valid_facts = facts.filter(
        has_valid_period & F.col("disbursed").isNotNull() & known(*AREA_KEY)
    )
    amounts = F.col("months.disbursed")
    median = F.col("usual")
    mad = F.col("spread")
    deviation = F.col("disbursed") - median
    return (
        grouped_totals(valid_facts, [*AREA_KEY, *MONTH_KEY], ["disbursed"])
        .groupBy(*AREA_KEY, "loan_year")
        .agg(F.collect_list(F.struct("loan_month", "disbursed")).alias("months"))
        .filter(F.size("months") >= min_months)
        .withColumn("usual", array_median(amounts))
        .withColumn(
            "spread",
            array_median(F.transform(amounts, lambda amount: F.abs(amount - median))),
        )
        .select(*AREA_KEY, "loan_year", F.inline("months"), "usual", "spread")
        .filter((mad > 0) & (F.abs(deviation) > mad * mad_threshold))
        .withColumns(
            {
                "usual": median.cast("double"),
                "spread": mad.cast("double"),
                "score": safe_divide(deviation, mad),
            }
        )
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down table from the grand total to individual intermediaries."""
    return rollup_by_geography(Warehouse(spark, data_dir).all_facts())


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five districts per province and year, for the map's detail view."""
    return find_top_districts(Warehouse(spark, data_dir).all_facts())


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_day: date = LAST_MONTH_END,
) -> DataFrame:
    """Return monthly lending per province over the reporting period, including empty months."""
    return province_trends(Warehouse(spark, data_dir).all_facts(), first_year, last_day)


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly district outliers that suggest a spike or amounts reported in the wrong unit."""
    return detect_monthly_anomalies(Warehouse(spark, data_dir).all_facts())
