"""Join helpers for broadcasting small tables, handling skewed keys and pruning partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.sources.files import stored_bytes
from lendlens.sources.scratch import materialize
from lendlens.tables import MONTH_KEY

BROADCAST_FILE_BYTES = 8 * 2**20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_FILE_BYTES
) -> DataFrame:
    """Mark a stored table for broadcast if its files are small, to avoid shuffling the other side.

    Larger tables fall back to a shuffle join. The explicit hint also applies on clusters that have
    automatic broadcast joins disabled.
    """
    return F.broadcast(df) if stored_bytes(df) <= max_bytes else df


def join_groups(
    df: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `keys` so that Spark can apply skew join optimization.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. Wrapping the keys in a struct forces a small extra
    shuffle of the aggregate. AQE then broadcasts it if it is small, or else splits the skewed keys.
    """
    keys = [keys] if isinstance(keys, str) else keys
    join_key = F.struct(*keys)
    agg_df = agg_df.withColumn("group_key", join_key).drop(*keys)
    return (
        df.withColumn("group_key", join_key)
        .join(agg_df, "group_key", how)
        .drop("group_key")
    )


def filter_to_matching_partitions(
    df: DataFrame, other: DataFrame, partition_col: str
) -> DataFrame:
    """Return the rows whose year or date in `partition_col` is null or occurs in `other`.

    If the table is partitioned by that column, all other partitions are pruned.
    """
    values = (
        other.select(partition_col)
        .distinct()
        .agg(F.collect_list(partition_col))
        .scalar()
    )
    return df.filter(
        F.array_contains(values, F.col(partition_col)) | F.isnull(partition_col)
    )


def filter_to_matching_months(facts: DataFrame, other: DataFrame) -> DataFrame:
    """Return the fact rows whose month occurs in `other`, using null-safe equality."""
    months = broadcast_if_small(materialize(other.select(*MONTH_KEY).distinct()))
    pruned = filter_to_matching_partitions(facts, months, "loan_year")
    return pruned.join(
        months,
        [pruned[name].eqNullSafe(months[name]) for name in MONTH_KEY],
        "left_semi",
    )
