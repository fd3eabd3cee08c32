"""UPDATE, INSERT and MERGE for tables that cannot be modified in place.

Each function takes the stored state, returns the full new state and is idempotent. A null in an
update overwrites the stored value like any other. Updates must have one row per key; duplicate
keys in the state are allowed and preserved.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.dates import timestamp_ntz_or_now


def update_all_rows(
    state: DataFrame, values: DataFrame, where: Column | None = None
) -> DataFrame:
    """Update rows that satisfy `where` from the single row of `values`, matching by column name."""
    with_values = state.withColumn("new", values.select(F.struct("*")).scalar())
    condition = F.lit(True) if where is None else where
    return with_values.withColumns(
        {
            name: F.when(condition, F.col("new")[name]).otherwise(F.col(name))
            for name in values.columns
        }
    ).select(*state.columns)


def update_matched(
    state: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update the rows that match `updates` on `keys`. No rows are inserted or deleted."""
    return _merge(state, updates, keys, "left")


def upsert(state: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update the rows that match `updates` on `keys`, and insert the unmatched updates."""
    return _merge(state, updates, keys, "full")


def insert_missing(state: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the rows with new keys, leaving existing rows unchanged."""
    new_rows = rows.alias("new").join(
        state.alias("old"), _null_safe_join_conditions(keys), "left_anti"
    )
    return state.unionByName(new_rows)


def set_modified_at(state: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Set `modified_at` to `run_time`, defaulting to the current time."""
    return state.withColumn("modified_at", timestamp_ntz_or_now(run_time))


def _merge(
    state: DataFrame, updates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    flagged_updates = updates.withColumn("is_update", F.lit(True))

    def merge_column(name: str) -> Column:
        old_value = F.col(f"old.{name}")
        if name not in updates.columns:
            return old_value
        return (
            F.when(F.col("is_update"), F.col(f"new.{name}"))
            .otherwise(old_value)
            .alias(name)
        )

    joined = state.alias("old").join(
        flagged_updates.alias("new"), _null_safe_join_conditions(keys), how
    )
    return joined.select(*map(merge_column, state.columns))


def _null_safe_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
