"""The landing zone: raw responses from the source service, partitioned by request.

A *fetch* is the set of responses to one request, identified by year and cut-off date. It should
contain a full snapshot of that year. Each fetch has its own folder, so loading one never lists or
opens the files of another. Deliveries are published atomically, so no job sees partial data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.sources.warehouse import Warehouse, empty_dataframe
from lendlens.tables import FEED_RESPONSES, Table

FETCH_KEY = ("cutoff_date", "request_year")

LANDING = Table("landing", partition_by="cutoff_date", subfolders=("request_year",))


class InvalidDeliveryError(ValueError):
    """Raised when delivered response files cannot be ingested as a fetch."""


def read_response_files(
    spark: SparkSession, location: str, cutoff_date: date, year: int | None = None
) -> DataFrame:
    """Read response files, one body per file, as a fetch. `year` defaults to the cut-off year.

    A response is identified by its cut-off date and file name, regardless of its folder.
    Raises `InvalidDeliveryError` for duplicate file names or zero-byte files. Spark silently skips
    zero-byte files, which would make a failed fetch look successful.
    """
    files = spark.read.format("binaryFile").load(location)
    cutoff_col = F.lit(cutoff_date)
    file_name = F.substring_index("path", "/", -1)
    read_count, distinct_name_count = files.agg(
        F.count("*"), F.count_distinct(file_name)
    ).first()
    if read_count != len(files._jdf.inputFiles()):
        raise InvalidDeliveryError(f"{location} holds a file of zero bytes")
    if read_count != distinct_name_count:
        raise InvalidDeliveryError(f"{location} holds several files of one name")
    return files.select(
        F.xxhash64(cutoff_col, file_name).alias("response_id"),
        cutoff_col.alias("cutoff_date"),
        F.lit(year or cutoff_date.year).alias("request_year"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").cast("string").alias("body"),
    )


def land_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert responses into the landing zone by `response_id`, so retries are idempotent."""
    version = warehouse.version(LANDING)
    if version.folders:
        dates = [
            row.cutoff_date
            for row in responses.select("cutoff_date").distinct().collect()
        ]
        existing = warehouse.read(LANDING, version.only(version.folders_of(dates)))
        responses = responses.unionByName(
            existing.join(responses, "response_id", "left_anti")
        )
    warehouse.replace_partitions(LANDING, responses, after=version)


def read_landed_responses(warehouse: Warehouse) -> DataFrame:
    """Read the responses of all fetches."""
    return warehouse.read_or_empty(
        LANDING, like=empty_dataframe(warehouse.spark, FEED_RESPONSES.schema)
    )


def read_landed_fetch(
    warehouse: Warehouse, cutoff_date: date, request_year: int
) -> DataFrame:
    """Read the responses of one fetch, or return an empty DataFrame if it has not landed."""
    version = warehouse.version(LANDING)
    for folder in version.folders_of([cutoff_date]):
        if warehouse.root.exists(
            fetch_folder := f"{folder}/request_year={request_year}"
        ):
            return warehouse.read(LANDING, version.only([fetch_folder]))
    return empty_dataframe(warehouse.spark, FEED_RESPONSES.schema)
