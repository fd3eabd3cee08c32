"""Check whether archived snapshots are loadable and report which fields fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.records import is_all_null, is_malformed
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import FEED_RECORDS


def count_validation_errors(records_df: DataFrame) -> DataFrame:
    """Count invalid records per snapshot and error type. `bad_records` counts each record once."""
    error_conditions = {
        "all_null": is_all_null(),
        "bad_year": is_malformed("loan_year"),
        "bad_month": is_malformed("loan_month"),
        "bad_borrowers": is_malformed("borrowers"),
        "bad_disbursed": is_malformed("disbursed"),
    }
    return (
        records_df.withColumns(error_conditions)
        .groupBy("cutoff_date")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(name).alias(name) for name in error_conditions),
            F.count_if(F.greatest(*error_conditions)).alias("bad_records"),
        )
        .withColumn("loadable", F.col("bad_records") == 0)
    )


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors per archived snapshot for reporting to the source service."""
    return count_validation_errors(Warehouse(spark, data_dir).read(FEED_RECORDS))
