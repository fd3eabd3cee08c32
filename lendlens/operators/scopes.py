"""Year filters and rollups for facts. Filters are pushed down and prune year partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.totals import grouped_totals
from lendlens.period import ALL_YEARS, Scope, parse_scope


def filter_by_scope(facts: DataFrame, scope: Scope) -> DataFrame:
    """Return the rows for one year, or all rows (including null years) if `scope` is `'all'`."""
    if parse_scope(scope) == ALL_YEARS:
        return facts
    return facts.filter(F.col("loan_year") == int(scope))


def filter_current_year(facts: DataFrame, as_of: date) -> DataFrame:
    """Return the rows for the year of `as_of`."""
    return facts.filter(F.col("loan_year") == as_of.year)


def aggregate_by_scope(yearly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up totals per `loan_year` and `keys` into totals per `scope` and `keys`.

    Each year contributes to its own scope and to `'all'`; a null year contributes only to `'all'`.
    """
    measures = [
        name for name in yearly_totals.columns if name not in ("loan_year", *keys)
    ]
    year = F.col("loan_year").cast("string")
    all_years = F.lit(ALL_YEARS)
    scopes = F.when(year.isNull(), F.array(all_years)).otherwise(
        F.array(all_years, year)
    )
    return grouped_totals(
        yearly_totals.withColumn("scope", F.explode(scopes)), ["scope", *keys], measures
    )
