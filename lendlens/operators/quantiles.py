"""Exact weighted quantiles for groups that are too large to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import widen_to_decimal
from lendlens.operators.joins import broadcast_if_small
from lendlens.operators.series import running_totals
from lendlens.operators.totals import grouped_totals
from lendlens.sources.scratch import materialize

# Log-scale bins are about 1% wide, so 146,000 bins cover all positive doubles.
_BINS_PER_E = 100


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Compute `p<percentile>` columns and the sums of `weight_col` and `extra_measures` per key.

    A percentile is the smallest value whose cumulative weight reaches that share of the total.
    Values must be positive, weights positive integers, and keys non-null.

    The first pass builds a histogram to find each percentile's bin and the cumulative weight
    needed within that bin. The second pass sorts only the values in those bins.
    """
    measures = [weight_col, *extra_measures]
    binned = df.withColumn("bin", F.floor(F.log(value_col) * _BINS_PER_E))
    window = Window.partitionBy(*keys)
    histogram = grouped_totals(binned, [*keys, "bin"], measures).select(
        *keys,
        "bin",
        F.col(weight_col).alias("in_bin"),
        (F.sum(weight_col).over(window.orderBy("bin")) - F.col(weight_col)).alias(
            "below_bin"
        ),
        F.struct(*(F.sum(name).over(window).alias(name) for name in measures)).alias(
            "totals"
        ),
    )
    target_weight = F.ceil(
        widen_to_decimal(F.col("totals")[weight_col]) * F.col("percent") / 100
    ).cast("long")
    target_bins = materialize(
        histogram.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("needed", target_weight - F.col("below_bin"))
        .filter(F.col("needed").between(1, F.col("in_bin")))
    )

    candidates = binned.join(
        broadcast_if_small(target_bins), [*keys, "bin"], "left_semi"
    )
    value_weights = grouped_totals(candidates, [*keys, "bin", value_col], [weight_col])
    cumulative = running_totals(
        value_weights, [*keys, "bin"], F.col(value_col), {"reached": weight_col}
    )
    return (
        cumulative.join(broadcast_if_small(target_bins), [*keys, "bin"])
        .filter(F.col("reached") >= F.col("needed"))
        .groupBy(*keys)
        .agg(
            *(F.max(F.col("totals")[name]).alias(name) for name in measures),
            *(
                F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
                for p in percentiles
            ),
        )
    )
