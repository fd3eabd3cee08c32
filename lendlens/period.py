"""Reporting period defaults and dashboard scope validation."""

import re
from datetime import datetime

# Default reporting period for the built-in queries, which callers can override. CLI jobs use the
# current time instead.
FIRST_YEAR = 2017
RUN_TIME = datetime(2023, 5, 5, 12)
RUN_DATE = RUN_TIME.date()
RUN_YEAR = RUN_DATE.year
LAST_MONTH_END = RUN_DATE.replace(month=4, day=30)

ALL_YEARS = "all"

Scope = str | int


def is_scope(scope: object) -> bool:
    """Return whether `scope` is exactly `'all'` or a four-digit year."""
    return scope == ALL_YEARS or re.fullmatch("[0-9]{4}", str(scope)) is not None


def parse_scope(scope: Scope) -> str:
    """Return `scope` as stored in the charts. Invalid values raise before any Spark job runs."""
    if not is_scope(scope):
        raise ValueError(f"scope must be 'all' or a four-digit year, not {scope!r}")
    return str(scope)
