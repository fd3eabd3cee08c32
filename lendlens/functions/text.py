"""String expressions for labels: the names of places, institutions and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_blank(name: str) -> Column:
    """Replace nulls with `''`, the dashboard's "unknown" value, keeping the column name."""
    return F.expr(f"coalesce({name}, '') AS {name}")


def known(*names: str) -> Column:
    """Check whether all the named columns are non-null and non-empty."""
    return F.expr(" AND ".join(f"{name} <> ''" for name in names))


def folded(label: Column | str) -> Column:
    """Lowercase a label, collapse repeated spaces and trim it. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(label), "[ \N{NO-BREAK SPACE}]+", " "))


def skeleton(label: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a label, then lowercase it."""
    return F.lower(F.regexp_replace(label, "[^A-Za-z0-9]+", ""))


def label_with_max_weight(label_col: str, weight_col: str) -> Column:
    """Aggregate to the label with the highest weight, breaking ties by ascending label."""
    return F.min(F.struct(F.negative(weight_col).alias("lightness"), F.col(label_col)))[
        label_col
    ]
