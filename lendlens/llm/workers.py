"""Distribute this package and broadcast its models to the Python workers."""

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from uuid import uuid4
from weakref import WeakSet

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from lendlens.llm.arrays import SLICE_BYTES
from lendlens.sources.files import Folder
from lendlens.sources.scratch import create_scratch_folder

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on workers without installing it, and cap the Arrow batch size.

    Spark defaults to 64 MB per batch, and an executor and each of its workers hold several copies.
    The limit is lowered for the session unless it has already been set explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        _distribute_package(spark)
        _initialized_contexts.add(spark.sparkContext)


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size. Workers reuse their copy and its cache across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def _distribute_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files("lendlens"), "lendlens")
    folder = Folder(spark, create_scratch_folder(spark))
    zip_name = f"lendlens-{uuid4().hex}.zip"
    folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(zip_name))


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
