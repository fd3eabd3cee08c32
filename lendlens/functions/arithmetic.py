"""Sums, ratios and percentages that are safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.tables import AMOUNT_TOTAL


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def amount_sum(amount: Column | str) -> Column:
    """Sum an amount and cast to `AMOUNT_TOTAL`, so the type is stable across re-aggregation."""
    return F.sum(amount).cast(AMOUNT_TOTAL)


def widen_to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal to avoid overflow or precision loss in multiplication."""
    return as_column(count).cast("decimal(19,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share_of_total(part: Column | str, total: Column | str) -> Column:
    """Return the count `part` as a percentage of `total`.

    A null part is treated as 0; a null or zero total returns null. Decimal arithmetic avoids
    floating-point error, so 29 of 200 is exactly 14.5.
    """
    return F.try_divide(
        widen_to_decimal(F.zeroifnull(part)) * 100, widen_to_decimal(total)
    )


def round_percent(percentage: Column | str) -> Column:
    """Round a percentage to an integer, with halves rounded away from zero."""
    return F.round(percentage, 0).try_cast("int")


def array_median(values: Column) -> Column:
    """Return the exact median of a small decimal array.

    For an even-length array, the two middle values are averaged.
    """
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) * F.lit("0.5").cast("decimal(1,1)")
