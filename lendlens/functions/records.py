"""Validation and casting rules that convert a feed record (16 string fields) to a fact row.

The rules are built as SQL strings. Building them from Column objects would take more than a
thousand JVM calls each time they are used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.tables import FACT_SCHEMA, FEED_KEYS

# Required formats for numeric fields. A cast alone would also accept `+5`, `4.5E6` or a third
# decimal place, which it would silently drop.
NUMBER_FORMATS = {
    "loan_year": "-?[0-9]+",
    "loan_month": "-?[0-9]+",
    "borrowers": "-?[0-9]+",
    "disbursed": "-?[0-9]+([.][0-9]{1,2})?",
}

# Fast path: in nearly every record, all four numeric fields are unpadded and too short to
# overflow. One match against this pattern skips four regex matches and four casts.
_PLAIN_NUMBERS_PATTERN = "[0-9]{1,9};[0-9]{1,9};[0-9]{1,18};[0-9]{1,18}([.][0-9]{1,2})?"

_ALL_NULL = f"coalesce({', '.join(FEED_KEYS.values())}) IS NULL"


def fact_columns() -> list[Column]:
    """Map a valid record's fields to fact columns. Text is unchanged; blank numbers become null."""
    return [F.expr(f"{_build_cast_sql(name)} AS {name}") for name in FEED_KEYS]


def is_malformed(fact_column: str) -> Column:
    """Check whether a non-blank numeric field has an invalid format or overflows its type."""
    return F.expr(_build_malformed_check_sql(fact_column))


def is_all_null() -> Column:
    """Check whether every field is null, as happens when an error object in an array is parsed."""
    return F.expr(_ALL_NULL)


def record_error_reason() -> Column:
    """Return `'all_null'` or the key of the first malformed number; null if the record is valid."""
    concat_sql = " || ';' || ".join(FEED_KEYS[name] for name in NUMBER_FORMATS)
    when_clauses = [
        f"WHEN {_build_malformed_check_sql(name)} THEN '{FEED_KEYS[name]}'"
        for name in NUMBER_FORMATS
    ]
    return F.expr(
        f"CASE WHEN {_build_full_match_sql(concat_sql, _PLAIN_NUMBERS_PATTERN)} THEN NULL"
        f" WHEN {_ALL_NULL} THEN 'all_null' {' '.join(when_clauses)} END"
    )


def _build_cast_sql(fact_column: str) -> str:
    field = FEED_KEYS[fact_column]
    if fact_column not in NUMBER_FORMATS:
        return field
    return (
        f"try_cast(trim({field}) AS {FACT_SCHEMA[fact_column].dataType.simpleString()})"
    )


def _build_malformed_check_sql(fact_column: str) -> str:
    trimmed_sql = f"trim({FEED_KEYS[fact_column]})"
    is_valid_sql = f"{_build_full_match_sql(trimmed_sql, NUMBER_FORMATS[fact_column])} AND {_build_cast_sql(fact_column)} IS NOT NULL"
    return f"({trimmed_sql} <> '' AND NOT ({is_valid_sql})) IS TRUE"


def _build_full_match_sql(sql_expr: str, pattern: str) -> str:
    return rf"({sql_expr}) RLIKE r'\A{pattern}\z'"
