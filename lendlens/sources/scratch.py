"""Helpers for caching intermediate results or materializing them to shared storage."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.files import TemporaryFolder

# Temporary folders owned by the current `materialize_steps` call, oldest first.
_step_tables: ContextVar[list[TemporaryFolder]] = ContextVar("step_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory, deleted when the application exits."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark)).location


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to the checkpoint directory and read it back.

    This truncates the lineage, and the result survives executor loss. It also gives Spark accurate
    size statistics for choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _step_tables.get([]).append(folder)
    rows.write.parquet(folder.path("rows"))
    return spark.read.schema(rows.schema).parquet(folder.path("rows"))


def materialize_steps(
    rows: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool] = lambda rows: False,
) -> DataFrame:
    """Apply and materialize each step, returning the first result to satisfy `until`, or the last.

    After each step, the previous result and any intermediates the step materialized are deleted,
    so storage use does not grow with the number of steps. The input `rows` is never deleted.
    """
    result_folders: list[TemporaryFolder] = []
    for step in steps:
        step_folders = result_folders.copy()
        token = _step_tables.set(step_folders)
        try:
            rows = materialize(step(rows))
        finally:
            _step_tables.reset(token)
        result_folders = [step_folders.pop()]
        for stale_folder in step_folders:
            stale_folder.discard()
        if until(rows):
            break
    _step_tables.get([]).extend(result_folders)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
