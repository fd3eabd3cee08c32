"""Cluster districts into segments with a similar sector mix using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lendlens.functions.text import known
from lendlens.operators.joins import join_groups
from lendlens.operators.totals import counted_totals, grouped_totals
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import AREA_KEY

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_SEEDS = (1, 2, 3)


def segment_districts(
    facts: DataFrame, segments: int = 5, min_rows: int = 20
) -> DataFrame:
    """Return the `segment` and centroid `distance` of each district with at least `min_rows` rows.

    A district's *mix* is the fraction of its borrowers in each sector group. Districts are weighted
    equally regardless of size. No segment is empty if there are at least `segments` distinct mixes.
    """
    districts = materialize(_sector_shares(facts, min_rows))
    num_distinct_mixes = districts.select("mix").distinct().count()
    k = min(segments, num_distinct_mixes)
    if k < 2:
        clustered = materialize(districts.withColumn("segment", F.lit(0)))
    else:
        clustered = _fill_empty_segments(materialize(_k_means(districts, k)), k)
    return _with_distance(clustered).select(
        *AREA_KEY, "borrowers", "segment", "distance"
    )


def district_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five segments for colouring the map."""
    return segment_districts(Warehouse(spark, data_dir).all_facts())


def _sector_shares(facts: DataFrame, min_rows: int) -> DataFrame:
    """Return each district's `mix`, a sorted array of sector groups and their borrower shares."""
    valid_facts = facts.filter(
        (F.col("borrowers") > 0) & known(*AREA_KEY, "sector_group")
    )

    def to_fraction(sector: Column) -> Column:
        fraction = sector["borrowers"] / F.col("borrowers")
        return F.struct(
            sector["sector_group"].alias("sector_group"), fraction.alias("fraction")
        )

    return (
        counted_totals(valid_facts, [*AREA_KEY, "sector_group"], ["borrowers"])
        .groupBy(*AREA_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("borrowers").alias("borrowers"),
            F.sort_array(F.collect_list(F.struct("sector_group", "borrowers"))).alias(
                "parts"
            ),
        )
        .filter(F.col("row_count") >= min_rows)
        .select(*AREA_KEY, "borrowers", F.transform("parts", to_fraction).alias("mix"))
    )


def _k_means(districts: DataFrame, segments: int) -> DataFrame:
    points = materialize(_with_features(districts))
    models = [
        KMeans(k=segments, seed=seed, predictionCol="segment").fit(points)
        for seed in _SEEDS
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(*districts.columns, "segment")


def _with_features(districts: DataFrame) -> DataFrame:
    """Add `features`, the mix as a sparse vector with one dimension per sector group."""
    shares = districts.select(*AREA_KEY, F.inline("mix"))
    indexer = StringIndexer(inputCol="sector_group", outputCol="axis").fit(shares)
    entries = F.sort_array(F.collect_list(F.struct("axis", "fraction")))
    # MLlib has no column function that builds a sparse vector, so parse one from JSON.
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(len(indexer.labelsArray[0])).alias("size"),
        entries["axis"].cast("array<int>").alias("indices"),
        entries["fraction"].alias("values"),
    )
    features = F.from_json(F.to_json(F.array(sparse_struct)), ArrayType(VectorUDT()))[0]
    vectors = (
        indexer.transform(shares).groupBy(*AREA_KEY).agg(features.alias("features"))
    )
    return districts.join(vectors, list(AREA_KEY))


def _fill_empty_segments(clustered: DataFrame, segments: int) -> DataFrame:
    """Fill each segment k-means left empty by reassigning the mix farthest from its centroid."""
    used_segments = {
        row.segment for row in clustered.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(segments)) - used_segments):
        farthest = (
            _with_distance(clustered)
            .agg(F.max(F.struct("distance", "mix"))["mix"])
            .scalar()
        )
        new_segment = F.when(F.col("mix") == farthest, empty_segment).otherwise(
            F.col("segment")
        )
        clustered = materialize(clustered.withColumn("segment", new_segment))
    return clustered


def _with_distance(clustered: DataFrame) -> DataFrame:
    """Add each district's Euclidean distance from its segment's centroid."""
    segment_sizes = clustered.groupBy("segment").agg(F.count("*").alias("districts"))
    shares = clustered.select("segment", F.inline("mix"))
    segment_sums = (
        grouped_totals(shares, ["segment", "sector_group"], ["fraction"])
        .groupBy("segment")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("sector_group", "fraction"))
            ).alias("sums")
        )
    )
    squared_diffs = F.map_zip_with(
        F.map_from_entries("mix"),
        "sums",
        lambda _, share, total: F.pow(
            F.zeroifnull(share) - total / F.col("districts"), 2
        ),
    )
    distance = F.sqrt(
        F.aggregate(F.map_values(squared_diffs), F.lit(0.0), lambda acc, x: acc + x)
    )
    joined = join_groups(
        clustered, segment_sums.join(segment_sizes, "segment"), "segment"
    )
    return joined.select(*clustered.columns, distance.alias("distance"))
