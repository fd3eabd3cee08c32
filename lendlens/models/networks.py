"""Cluster intermediaries by fuzzy name matching or by shared lending districts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.text import label_with_max_weight, known, skeleton
from lendlens.operators.graph import with_component
from lendlens.operators.joins import join_groups
from lendlens.operators.spelling import one_edit_links
from lendlens.operators.totals import counted_totals, union_tables
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import AREA_KEY, FACT_TABLES, OUTSTANDING


def cluster_names(df: DataFrame) -> DataFrame:
    """Return each distinct `linkage` with its cluster's most frequent name and size.

    Two names are linked if their letters and digits are within edit distance 1, ignoring case.
    Clusters are the connected components. A name with no letters or digits is its own cluster.
    """
    names = materialize(
        counted_totals(
            df.filter(F.col("linkage").isNotNull()), ["linkage"], ()
        ).withColumns(
            {
                "skeleton": skeleton("linkage"),
                "name_id": F.monotonically_increasing_id(),
            }
        )
    )
    normalized_names = materialize(
        names.filter(known("skeleton"))
        .groupBy("skeleton")
        .agg(F.min("name_id").alias("first_id"))
    )
    edges = one_edit_links(normalized_names, "first_id", "skeleton")
    components = with_component(normalized_names, edges, "first_id")
    members = materialize(
        names.join(components, "skeleton", "left").select(
            "linkage", "row_count", F.coalesce("component", "name_id").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        label_with_max_weight("linkage", "row_count").alias("main_name"),
        F.count("*").alias("cluster_size"),
    )
    clustered_names = join_groups(members, clusters, "cluster")
    return clustered_names.select("linkage", "main_name", "row_count", "cluster_size")


def find_markets(
    facts: DataFrame, min_rows: int = 3, min_percent: int = 10
) -> DataFrame:
    """Assign linkages to markets, the connected components of the linkage-district graph.

    A linkage has an edge to each district with at least `min_rows` and `min_percent` of its rows,
    and is omitted if it has none. The defaults allow at most ten edges per linkage, so components
    are computed on the much smaller district-only graph. A market is named after its
    lexicographically smallest linkage.
    """
    linkage_area_totals = materialize(
        counted_totals(
            facts.filter(known("linkage", *AREA_KEY)),
            ["linkage", *AREA_KEY],
            ["borrowers"],
        )
    )
    linkage_totals = linkage_area_totals.groupBy("linkage").agg(
        F.sum("row_count").alias("linkage_rows")
    )
    row_count = F.col("row_count")
    area = F.struct(*AREA_KEY)
    edges = materialize(
        join_groups(linkage_area_totals, linkage_totals, "linkage")
        .filter(
            (row_count >= min_rows)
            & (row_count * 100 >= F.col("linkage_rows") * min_percent)
        )
        .select(
            "linkage",
            area.alias("area"),
            F.min(area).over(Window.partitionBy("linkage")).alias("home"),
            F.zeroifnull("borrowers").alias("borrowers"),
        )
    )
    components = with_component(edges, edges.select("area", "home"), "home")
    is_home_area = F.col("area") == F.col("home")
    markets = components.groupBy("component").agg(
        F.min("linkage").alias("market"),
        F.count_if(is_home_area).alias("market_linkages"),
        F.count_distinct("area").alias("market_areas"),
        F.sum("borrowers").alias("market_borrowers"),
    )
    members = components.filter(is_home_area).select("linkage", "component")
    return join_groups(members, markets, "component").drop("component")


def linkage_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each intermediary name in the fact and balance tables to a canonical name."""
    warehouse = Warehouse(spark, data_dir)
    tables = (*FACT_TABLES, OUTSTANDING)
    return cluster_names(
        union_tables([warehouse.read(table).select("linkage") for table in tables])
    )


def lending_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local markets within which intermediaries share contagion risk."""
    return find_markets(Warehouse(spark, data_dir).all_facts())
