"""Helpers for running streaming jobs from a file source with exactly-once writes."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlens.sources.files import Folder
from lendlens.sources.scratch import cached, create_scratch_folder
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import Table

StreamJob = Callable[[Warehouse, DataFrame], DataStreamWriter]


def read_inbox(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Stream Parquet files from anywhere under `input_dir`, using the schema of `table`.

    `maxFileAge` is raised because by default Spark ignores files a week older than the newest one.
    """
    reader = spark.readStream.schema(table.schema)
    return reader.options(recursiveFileLookup="true", maxFileAge="36500d").parquet(
        input_dir
    )


def checkpoint_location(warehouse: Warehouse, job_name: str) -> str:
    """Return a job's checkpoint path, located with its tables because they must stay in sync."""
    return warehouse.root.path(f"_streams/{job_name}")


def for_each_batch(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `write_batch(batch, tag)` for each micro-batch.

    After a failure, Spark retries the last batch with the same tag. To be idempotent, a callback
    that appends must commit the tag with its rows and skip any table that already has that tag.
    Batches of a streaming aggregation are cached to avoid recomputing the state on each action.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with nullcontext() if mode == "append" else cached(batch):
            write_batch(batch, f"{job_name} batch {batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_location(warehouse, job_name))


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    warehouse: Warehouse, table: Table, job: StreamJob, num_batches: int = 3
) -> Warehouse:
    """Replay a stored table through a streaming job in a sandbox, and return the sandbox.

    Rows are assigned to batches at random to simulate worst-case out-of-order arrival. The job is
    stopped before the last batch and restarted from its checkpoint.
    """
    spark = warehouse.spark
    sandbox = warehouse.sandbox()
    staging = Folder(spark, create_scratch_folder(spark))
    source = warehouse.read(table)
    batched = source.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    batched.write.parquet(staging.path("outbox"), partitionBy="delivery")
    batch_dirs = staging.glob("outbox/delivery=*")
    if not batch_dirs:
        batch_dirs = ["outbox/delivery=empty"]
        source.write.parquet(staging.path(batch_dirs[0]))

    staging.make_folder("inbox")
    writer = job(sandbox, read_inbox(spark, staging.path("inbox"), table))
    for run_dirs in filter(None, (batch_dirs[:-1], batch_dirs[-1:])):
        query = writer.start()
        try:
            for batch_dir in run_dirs:
                staging.rename(
                    batch_dir, batch_dir.replace("outbox/delivery=", "inbox/")
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return sandbox
