"""Date expressions. A *month number* counts months from year 0, so months can be subtracted."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_date_parts(as_of: Column | date | None = None) -> tuple[Column, Column]:
    """Return the fetch parameters `run_date` (`YYYY-MM-DD`) and `run_year`. Defaults to today."""
    run_date = F.current_date() if as_of is None else F.lit(as_of)
    return F.date_format(run_date, "yyyy-MM-dd").alias("run_date"), F.year(
        run_date
    ).alias("run_year")


def timestamp_ntz_or_now(timestamp: datetime | None = None) -> Column:
    """Return `timestamp` as a `timestamp_ntz` column, defaulting to the current time."""
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_span(start_year: int, end_date: date) -> tuple[int, int]:
    """Return the month numbers for January of `start_year` and the month of `end_date`."""
    return start_year * 12, end_date.year * 12 + end_date.month - 1


def has_valid_month() -> Column:
    """Check whether `loan_month` is between 1 and 12."""
    return F.col("loan_month").between(1, 12)


def month_number() -> Column:
    """Compute the month number from `loan_year` and `loan_month`."""
    return F.col("loan_year").cast("long") * 12 + F.col("loan_month") - 1


def within_months(start: int, end: int) -> Column:
    """Check whether a fact row falls between two month numbers, inclusive.

    The separate filter on `loan_year` enables predicate pushdown.
    """
    in_year_range = F.col("loan_year").between(start // 12, end // 12)
    return in_year_range & has_valid_month() & month_number().between(start, end)


def year_of(month_num: Column) -> Column:
    """Extract the year from a month number."""
    return F.floor(month_num / 12).cast("int")


def month_of(month_num: Column) -> Column:
    """Extract the calendar month (1 to 12) from a month number."""
    return (F.pmod(month_num, 12) + 1).cast("int")


def first_day_of(month_num: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return F.make_date(year_of(month_num), month_of(month_num), F.lit(1))
