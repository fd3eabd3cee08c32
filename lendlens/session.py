"""SparkSession setup with the configuration the library is tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few year or date partitions, so concurrent writers avoid a sort.
    _MAX_FILE_WRITERS_CONF: "16",
    # Avoid falling back to sort-based aggregation for a task's sketches (one per province and year).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Capturing the Python call site of every Column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("lendlens").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers on any session, so partitioned writes skip sorting.

    By default each task sorts its rows by partition before writing. The decoded rows are many times
    larger than in Parquet and spill to disk. An existing limit on concurrent writers is preserved.
    """
    previous = spark.conf.get(_MAX_FILE_WRITERS_CONF)
    spark.conf.set(
        _MAX_FILE_WRITERS_CONF,
        previous if int(previous) > 0 else _SETTINGS[_MAX_FILE_WRITERS_CONF],
    )
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_CONF, previous)
