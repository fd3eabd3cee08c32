"""Export borrower demographics by district as CSV files for the public open-data release."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.text import or_blank
from lendlens.plans.charts import LIVE_CHARTS, label_subtotals
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import AREA_KEY, MEASURES

RELEASE_NAME = "open_data"
MIN_BORROWERS = 10

_BREAKDOWN_KEYS = ("loan_year", *AREA_KEY, "chart_type")
_RELEASE_SCHEMA = (
    "loan_year int, province string, district string, chart_type string, label string,"
    " status string, borrowers bigint, disbursed decimal(30,2)"
)
# Use RFC 4180 quoting and preserve leading/trailing spaces and embedded line breaks in labels.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quoteAll": True,
}


def suppress_small_groups(
    facts_df: DataFrame, min_borrowers: int = MIN_BORROWERS
) -> DataFrame:
    """Sum measures by label in each *breakdown* (year, district, chart), suppressing small groups.

    A label below `min_borrowers` gets `status` `'small'` and null measures. If it is the only one
    in its breakdown, its values could be derived by subtracting the others from the total, so the
    next smallest is also suppressed, as `'cover'` (complementary suppression). Ties are broken by
    ascending label. Rows without a year or a positive borrower count are excluded.
    """
    eligible_df = facts_df.filter(
        (F.col("borrowers") > 0) & F.col("loan_year").isNotNull()
    )
    filled_df = eligible_df.select(
        "loan_year", *map(or_blank, AREA_KEY + LIVE_CHARTS), *MEASURES
    )
    subtotals_df = label_subtotals(filled_df, LIVE_CHARTS, ["loan_year", *AREA_KEY])

    is_small = F.col("borrowers") < min_borrowers
    sort_key = F.struct("borrowers", "label")
    breakdown_window = Window.partitionBy(*_BREAKDOWN_KEYS)
    has_one_small_group = F.count_if(is_small).over(breakdown_window) == 1
    is_next_smallest = sort_key == F.min(F.when(~is_small, sort_key)).over(
        breakdown_window
    )
    status = (
        F.when(is_small, "small")
        .when(has_one_small_group & is_next_smallest, "cover")
        .otherwise("shown")
    )
    masked_measures = (
        F.when(F.col("status") == "shown", F.col(name)).alias(name) for name in MEASURES
    )
    return subtotals_df.withColumn("status", status).select(
        *_BREAKDOWN_KEYS, "label", "status", *masked_measures
    )


def publish_release(warehouse: Warehouse) -> None:
    """Publish a new release to `open_data` and archive the previous one under `_releases`.

    Files are fully written to a staging directory before being moved into place, so a failed
    write leaves the current release unchanged.
    """
    root = warehouse.root
    run_dir = f"_releases/{uuid4().hex}"
    suppress_small_groups(warehouse.all_facts()).write.options(**_CSV_OPTIONS).csv(
        root.path(f"{run_dir}/new")
    )
    if root.exists(RELEASE_NAME):
        root.rename(RELEASE_NAME, f"{run_dir}/replaced")
    root.rename(f"{run_dir}/new", RELEASE_NAME)


def read_release(warehouse: Warehouse) -> DataFrame:
    """Read the current release from its CSV files."""
    reader = warehouse.spark.read.schema(_RELEASE_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(warehouse.root.path(RELEASE_NAME)).fillna("")


def open_data_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export public district demographics, suppressing small groups to prevent re-identification.

    Dry run in a sandbox; returns the rows read back from the exported files.
    """
    warehouse = Warehouse(spark, data_dir).sandbox()
    publish_release(warehouse)
    return read_release(warehouse)
