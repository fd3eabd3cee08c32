"""Reports on the intermediaries ("linkages") through which loans reach borrowers.

Linkage cardinality grows with the data, which is skewed toward a few national linkages. Every
report therefore aggregates by linkage first, and no window partition holds more than one
linkage's years or months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import amount_sum, safe_divide, widen_to_decimal
from lendlens.functions.dates import (
    first_day_of,
    month_number,
    month_span,
    within_months,
)
from lendlens.functions.text import label_with_max_weight, known, or_blank
from lendlens.operators.joins import join_groups
from lendlens.operators.series import fill_periods, running_totals
from lendlens.operators.totals import grouped_totals, union_tables, sums
from lendlens.period import FIRST_YEAR, LAST_MONTH_END, RUN_YEAR
from lendlens.plans.charts import LIVE_CHARTS, label_subtotals
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import AREA_KEY, BALANCES, MEASURES, OUTSTANDING


def rank_linkages(facts: DataFrame) -> DataFrame:
    """Rank linkages by amount disbursed per year, with district count and prior-year rank.

    Ties share the same rank (`place`). `cumulative_share` is the fraction of the year's lending
    from linkages at this rank or better.
    """
    group_keys = ["loan_year", "linkage"]
    valid_facts = facts.filter(F.col("loan_year").isNotNull() & known("linkage"))
    linkage_totals = materialize(
        grouped_totals(valid_facts, [*group_keys, *AREA_KEY])
        .groupBy(group_keys)
        .agg(*sums(valid_facts), F.count_if(known(*AREA_KEY)).alias("districts"))
        .withColumns({name: F.zeroifnull(name) for name in MEASURES})
    )
    cumulative = running_totals(
        linkage_totals.groupBy("loan_year", "disbursed").agg(
            F.count("*").alias("tied"), amount_sum("disbursed").alias("level_amount")
        ),
        ["loan_year"],
        F.desc("disbursed"),
        {"linkages_so_far": "tied", "amount_so_far": "level_amount"},
    )
    year_totals = linkage_totals.groupBy("loan_year").agg(
        amount_sum("disbursed").alias("year_amount")
    )
    linkage_window = Window.partitionBy("linkage").orderBy(
        F.col("loan_year").cast("long")
    )
    return (
        linkage_totals.join(
            join_groups(cumulative, year_totals, "loan_year"),
            ["loan_year", "disbursed"],
        )
        .withColumn("place", F.col("linkages_so_far") - F.col("tied") + 1)
        .select(
            *linkage_totals.columns,
            "place",
            F.max("place")
            .over(linkage_window.rangeBetween(-1, -1))
            .alias("previous_place"),
            safe_divide("amount_so_far", "year_amount").alias("cumulative_share"),
        )
    )


def district_concentration(facts: DataFrame) -> DataFrame:
    """Compute the top linkage and `hhi` (sum of squared market shares) per district and year."""
    market_keys = ["loan_year", *AREA_KEY]
    is_disbursed = F.col("disbursed") > 0
    valid_facts = facts.filter(
        is_disbursed & F.col("loan_year").isNotNull() & known(*AREA_KEY, "linkage")
    )
    amount = F.col("disbursed")
    total = amount_sum("disbursed")
    return (
        grouped_totals(valid_facts, [*market_keys, "linkage"], ["disbursed"])
        .groupBy(market_keys)
        .agg(
            total.alias("disbursed"),
            F.count("*").alias("linkages"),
            safe_divide(F.sum(F.pow(amount, 2)), F.pow(total, 2)).alias("hhi"),
            label_with_max_weight("linkage", "disbursed").alias("top_linkage"),
            safe_divide(F.max(amount), total).alias("top_share"),
        )
    )


def join_lending_and_balances(facts: DataFrame, outstanding: DataFrame) -> DataFrame:
    """Sum lending to date and outstanding balances for each linkage and province in either table."""
    keys = [or_blank("linkage"), or_blank("province")]
    combined = union_tables(
        [
            facts.select(*keys, *MEASURES, F.lit(True).alias("is_fact")),
            outstanding.select(*keys, *BALANCES, F.lit(False).alias("is_fact")),
        ],
        fill_missing=True,
    )
    found_in = (
        F.when(F.every("is_fact"), "facts")
        .when(F.some("is_fact"), "both")
        .otherwise("outstanding")
    )
    return (
        combined.groupBy("linkage", "province")
        .agg(found_in.alias("found_in"), *sums(combined, MEASURES + BALANCES))
        .withColumns(
            {
                "outstanding_ratio": safe_divide("outstanding_disbursed", "disbursed"),
                "repaid_ratio": safe_divide(
                    F.col("drawn") - F.col("outstanding_financing"), "drawn"
                ),
            }
        )
    )


def cohort_retention(facts: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute yearly linkage retention, with cohorts defined by first lending year."""
    in_period = F.col("loan_year").between(first_year, last_year)
    valid_facts = facts.filter((F.col("borrowers") > 0) & in_period & known("linkage"))
    cohorts = (
        grouped_totals(valid_facts, ["linkage", "loan_year"])
        .withColumn(
            "cohort_year", F.min("loan_year").over(Window.partitionBy("linkage"))
        )
        .groupBy("cohort_year", "loan_year")
        .agg(F.count("*").alias("active_linkages"), *sums(valid_facts))
    )
    cohort_size = F.first("active_linkages").over(
        Window.partitionBy("cohort_year").orderBy("loan_year")
    )
    filled_cohorts = fill_periods(
        cohorts, ["cohort_year"], "loan_year", F.col("cohort_year"), last_year
    )
    return filled_cohorts.select(
        "cohort_year",
        "loan_year",
        cohort_size.alias("cohort_size"),
        "active_linkages",
        safe_divide("active_linkages", cohort_size).alias("retention"),
        *MEASURES,
    )


def find_reporting_gaps(
    facts: DataFrame, first_year: int, last_day: date, min_months: int = 3
) -> DataFrame:
    """Find gaps of at least `min_months` consecutive months after a linkage's first report.

    `resumed` is false if the gap extends to the end of the period.
    """
    first_month, last_month = month_span(first_year, last_day)
    reported_months = (
        facts.filter(within_months(first_month, last_month) & known("linkage"))
        .select("linkage", month_number().alias("month"))
        .distinct()
    )
    next_reported = F.lead("month").over(Window.partitionBy("linkage").orderBy("month"))
    gap_start = F.col("month") + 1
    gap_end = F.coalesce(next_reported - 1, F.lit(last_month))
    gaps = reported_months.select(
        "linkage",
        first_day_of(gap_start).alias("gap_start"),
        first_day_of(gap_end).alias("gap_end"),
        (gap_end - gap_start + 1).cast("int").alias("gap_months"),
        next_reported.isNotNull().alias("resumed"),
    )
    return gaps.filter(F.col("gap_months") >= min_months)


def linkage_chart_shares(facts: DataFrame) -> DataFrame:
    """Compute the five charts per linkage, each with integer percentages that sum to exactly 100.

    Uses the largest remainder method: each share is rounded down, and the remaining points go to
    the labels with the largest remainders. Each window partition holds the labels of one chart
    for one linkage.
    """
    valid_facts = facts.filter(F.col("borrowers") > 0)
    labelled = valid_facts.select(
        *map(or_blank, ("linkage", *LIVE_CHARTS)), "borrowers"
    )
    subtotals = label_subtotals(labelled, LIVE_CHARTS, ["linkage"], ["borrowers"])
    chart_window = Window.partitionBy("linkage", "chart_type")
    numerator = widen_to_decimal("borrowers") * 100
    total = widen_to_decimal("total")
    remainder_rank = F.row_number().over(
        chart_window.orderBy(F.desc("remainder"), "label")
    )
    adjustment = (remainder_rank <= 100 - F.sum("whole").over(chart_window)).cast("int")
    return (
        subtotals.withColumn("total", F.sum("borrowers").over(chart_window))
        .withColumn("whole", F.call_function("div", numerator, total).cast("int"))
        .withColumn("remainder", F.pmod(numerator, total).cast("long"))
        .select(*subtotals.columns, (F.col("whole") + adjustment).alias("share_pct"))
    )


def linkage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly ranking of all linkages."""
    return rank_linkages(Warehouse(spark, data_dir).all_facts())


def linkage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market concentration of linkages per district and year."""
    return district_concentration(Warehouse(spark, data_dir).all_facts())


def outstanding_by_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lending totals and outstanding balances by linkage and province."""
    warehouse = Warehouse(spark, data_dir)
    return join_lending_and_balances(warehouse.all_facts(), warehouse.read(OUTSTANDING))


def linkage_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = RUN_YEAR,
) -> DataFrame:
    """Return linkage retention by first lending year."""
    return cohort_retention(
        Warehouse(spark, data_dir).all_facts(), first_year, last_year
    )


def reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_day: date = LAST_MONTH_END,
) -> DataFrame:
    """Return gaps of three months or more, which indicate missing data or a pause in lending."""
    return find_reporting_gaps(
        Warehouse(spark, data_dir).all_facts(), first_year, last_day
    )


def chart_shares_to_hundred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for each linkage, with rounded percentages that sum to 100."""
    return linkage_chart_shares(Warehouse(spark, data_dir).all_facts())
