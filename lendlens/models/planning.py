"""Target planning: forecast next year's borrowers and allocate a goal across intermediaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.dates import has_valid_month, month_number, month_of, year_of
from lendlens.functions.text import known
from lendlens.operators.fitting import fit_margins
from lendlens.operators.series import fill_periods
from lendlens.operators.totals import grouped_totals
from lendlens.period import FIRST_YEAR, RUN_YEAR
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Facts, Warehouse
from lendlens.tables import MONTH_KEY, TARGETS

# Number of highest and of lowest months excluded from the trimmed mean that gives a year's level.
_TRIMMED_MONTHS = 2


def allocate_goal(
    facts: Facts, targets: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Allocate the borrower goal across linkages and sectors by iterative proportional fitting.

    Historical borrower counts provide the seed weights. They are fitted to the current totals per
    linkage and per sector, and then scaled to the goal. If there is no goal, `allocation` is
    null.
    """
    is_valid = (F.col("borrowers") > 0) & known("linkage", "sector")
    history, current = (table.filter(is_valid) for table in facts)
    fitted = fit_margins(
        history.groupBy("linkage", "sector").agg(
            F.sum("borrowers").alias("history_borrowers")
        ),
        "history_borrowers",
        grouped_totals(current, ["linkage"], ["borrowers"]),
        grouped_totals(current, ["sector"], ["borrowers"]),
        num_iterations,
    )
    goal = (
        targets.filter(F.col("target_type") == "borrowers").agg(F.max("goal")).scalar()
    )
    share = F.col("fitted") / fitted.agg(F.sum("fitted")).scalar()
    return fitted.withColumn("allocation", share * goal)


def forecast_borrowers(
    history: DataFrame, first_year: int, year: int, min_months: int = 24
) -> DataFrame:
    """Forecast each month of `year` for provinces with at least `min_months` of earlier data.

    The forecast is the product of the province's previous-year level, national growth and the
    national seasonal index. Medians and trimmed means make all three robust to outliers. The output
    also includes `actual` and a seasonal naive `baseline` (the same month a year earlier).
    """
    in_period = F.col("loan_year").between(first_year, year) & has_valid_month()
    valid_facts = history.filter(
        in_period & (F.col("borrowers") > 0) & known("province")
    )
    monthly = grouped_totals(
        valid_facts, ["province", month_number().alias("month")], ["borrowers"]
    )
    is_training = F.col("loan_year") < year
    province_window = Window.partitionBy("province")
    series = materialize(
        fill_periods(monthly, ["province"], "month", first_year * 12, year * 12 + 11)
        .withColumns(
            {
                "loan_year": year_of(F.col("month")),
                "loan_month": month_of(F.col("month")),
            }
        )
        .withColumns(
            {
                "baseline": F.lag("borrowers", 12).over(
                    province_window.orderBy("month")
                ),
                "months_seen": F.count_if(is_training & (F.col("borrowers") > 0)).over(
                    province_window
                ),
            }
        )
        .filter(F.col("months_seen") >= min_months)
    )

    seasonal_index = _seasonal_index(series.filter(is_training))
    levels = _yearly_levels(series.filter(is_training), seasonal_index)
    growth = _national_growth(levels)
    latest_levels = levels.filter(F.col("loan_year") == year - 1).select(
        "province", "level"
    )
    forecast = F.zeroifnull(F.col("level") * growth * F.col("season")).alias("forecast")
    return (
        series.filter(~is_training)
        .join(latest_levels, "province", "left")
        .join(seasonal_index, "loan_month", "left")
        .select(
            "province",
            "loan_month",
            F.col("borrowers").alias("actual"),
            "baseline",
            forecast,
        )
    )


def target_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intermediary's allocation of the annual borrower goal, by sector."""
    warehouse = Warehouse(spark, data_dir)
    return allocate_goal(warehouse.facts(), warehouse.read(TARGETS))


def borrower_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    year: int = RUN_YEAR - 1,
) -> DataFrame:
    """Forecast monthly borrowers per province. Defaults to a backtest on the last full year."""
    return forecast_borrowers(
        Warehouse(spark, data_dir).facts().history, first_year, year
    )


def _seasonal_index(series: DataFrame) -> DataFrame:
    """Return each month's median ratio, across years, of its volume to the year's monthly mean."""
    national_totals = grouped_totals(series, MONTH_KEY, ["borrowers"])
    monthly_mean = F.avg("borrowers").over(Window.partitionBy("loan_year"))
    ratios = national_totals.withColumn(
        "index", F.try_divide("borrowers", monthly_mean)
    )
    return ratios.groupBy("loan_month").agg(F.median("index").alias("season"))


def _yearly_levels(series: DataFrame, seasonal_index: DataFrame) -> DataFrame:
    """Return the trimmed mean of seasonally adjusted monthly borrowers per province and year."""
    adjusted = F.try_divide("borrowers", "season")
    num_months = F.size("months")
    trim_count = F.least(F.lit(_TRIMMED_MONTHS), F.shiftright(num_months - 1, 1))
    trimmed_values = F.slice("months", trim_count + 1, num_months - 2 * trim_count)
    level = F.aggregate(trimmed_values, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        trimmed_values
    )
    return (
        series.join(seasonal_index.filter(F.col("season") > 0), "loan_month")
        .groupBy("province", "loan_year")
        .agg(F.sort_array(F.collect_list(adjusted)).alias("months"))
        .select("province", "loan_year", level.alias("level"))
    )


def _national_growth(levels: DataFrame) -> Column:
    """Return the national growth factor from extrapolating the mean annual change by one year."""
    annual = (
        levels.groupBy("loan_year")
        .agg(F.sum("level").alias("level"))
        .filter(F.col("level") > 0)
    )
    first = F.min_by("level", "loan_year")
    last = F.max_by("level", "loan_year")
    mean_change = F.try_divide(last - first, F.max("loan_year") - F.min("loan_year"))
    return annual.agg(
        F.greatest(1 + F.zeroifnull(mean_change / last), F.lit(0.0))
    ).scalar()
