"""Streaming jobs that ingest, monitor and deduplicate responses from the source service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlens.functions.records import fact_columns, record_error_reason
from lendlens.operators.merge import upsert
from lendlens.operators.totals import union_tables
from lendlens.plans.feed import (
    EMPTY_BODY,
    FAILED_BODY,
    decode_responses,
    is_record,
    parse_bodies,
)
from lendlens.plans.snapshots import snapshot_dates
from lendlens.sources.landing import FETCH_KEY
from lendlens.sources.scratch import cached
from lendlens.sources.warehouse import Warehouse, empty_dataframe, read_parquet
from lendlens.streaming.compaction import compact
from lendlens.streaming.runner import for_each_batch, checkpoint_location, replay
from lendlens.tables import FEED_KEYS, FEED_RESPONSES, Table

FETCH_HEALTH = Table("fetch_health")
UNIQUE_RESPONSES = Table("unique_responses", partition_by="cutoff_date")

DECODED_FEED = "decoded_feed"
ARCHIVE, QUARANTINE = "archive", "quarantine"


def archive_responses(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Decode responses and write each record exactly once to the fact archive or the quarantine.

    Both are partitions of a single file sink, with a third for empty responses. Each body is
    therefore parsed once, and Spark commits the archive and the quarantine atomically.
    """
    writer = (
        _decode_and_classify(responses)
        .writeStream.format("parquet")
        .partitionBy("section")
    )
    return writer.options(
        path=warehouse.root.path(DECODED_FEED),
        checkpointLocation=checkpoint_location(warehouse, DECODED_FEED),
    )


def read_archived_facts(warehouse: Warehouse) -> DataFrame:
    """Read the valid records written by `archive_responses`, as facts with their fetch key."""
    archived = _read_decoded_feed(warehouse).filter(F.col("section") == ARCHIVE)
    return archived.select(*FETCH_KEY, "response_id", "position", "fact.*")


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Read the raw failed bodies and invalid records quarantined by `archive_responses`."""
    quarantined = _read_decoded_feed(warehouse).filter(F.col("section") == QUARANTINE)
    return quarantined.select(
        *FETCH_KEY, "response_id", "position", "reason", "body", "raw_record"
    )


def watch_fetches(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Maintain hourly source service metrics: volume, and failed, empty and late responses.

    The state is only one row per hour, so it never needs eviction and late responses always count.
    """
    is_late = F.col("received_at").cast("date") > F.col("cutoff_date")
    hourly_metrics = (
        parse_bodies(responses, fields=())
        .groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("records").isNull()).alias("failed_bodies"),
            F.count_if(F.array_size("records") == 0).alias("empty_bodies"),
            F.count_if(is_late).alias("late_responses"),
            F.sum(F.zeroifnull(F.octet_length("body"))).alias("body_bytes"),
        )
    )

    def write_batch(updates: DataFrame, tag: str) -> None:
        warehouse.update(
            FETCH_HEALTH, lambda df: upsert(df, updates, ["hour_start"]), like=updates
        )

    return for_each_batch(
        warehouse, FETCH_HEALTH.name, hourly_metrics, write_batch, mode="update"
    )


def drop_resent_bodies(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Deduplicate response bodies per fetch, so source retries do not double-count borrowers.

    The stored hashes act as the deduplication state, so a duplicate is detected however late it
    arrives, and only the few folders for the batch's dates are read. Duplicates within a batch are
    reduced to one ID before any shuffle; `dropDuplicates` would shuffle them all, bodies included,
    to a single task.
    """
    dedup_key = [*FETCH_KEY, "body_sha256"]
    digest_cols = {
        "body_sha256": F.sha2("body", 256),
        "body_bytes": F.octet_length("body").cast("long"),
    }

    def write_batch(batch: DataFrame, tag: str) -> None:
        with cached(
            batch.filter(F.col("body").isNotNull()).withColumns(digest_cols)
        ) as incoming:
            batch_dates = snapshot_dates(incoming)
            version = warehouse.version(UNIQUE_RESPONSES)
            dfs = [incoming]
            if folders := version.folders_of(batch_dates):
                existing = warehouse.read(UNIQUE_RESPONSES, version.only(folders))
                dfs.append(existing.select(dedup_key))
            first_ids = (
                union_tables(dfs, fill_missing=True)
                .groupBy(dedup_key)
                .agg(
                    F.min("response_id").alias("response_id"),
                    F.every(F.isnotnull("response_id")).alias("is_new"),
                )
            )
            new_responses = incoming.join(
                first_ids.filter("is_new"), "response_id", "left_semi"
            )
            warehouse.append(UNIQUE_RESPONSES, new_responses, tag=tag)
        compact(
            warehouse, UNIQUE_RESPONSES, lambda df: df.hint("rebalance"), batch_dates
        )

    return for_each_batch(warehouse, UNIQUE_RESPONSES.name, responses, write_batch)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming responses into typed facts and a quarantine, with exactly-once writes.

    Replays the responses through `archive_responses` and returns counts and totals per fetch.
    """
    decoded = _read_decoded_feed(
        replay(Warehouse(spark, data_dir), FEED_RESPONSES, archive_responses)
    )
    return decoded.groupBy(*FETCH_KEY).agg(
        F.count_if(F.zeroifnull("position") == 0).alias("responses"),
        F.count_if(F.col("reason") == FAILED_BODY).alias("failed_bodies"),
        F.count_if(F.col("section") == ARCHIVE).alias("good_records"),
        F.count_if(F.col("reason") != FAILED_BODY).alias("bad_records"),
        F.sum("fact.borrowers").alias("borrowers"),
        F.sum("fact.disbursed").alias("disbursed"),
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the source service for failed, empty and late responses per hour.

    Replays the responses through `watch_fetches` and returns the stored hourly metrics.
    """
    return replay(Warehouse(spark, data_dir), FEED_RESPONSES, watch_fetches).read(
        FETCH_HEALTH
    )


def stream_response_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate response bodies within each fetch to avoid double-counting borrowers.

    Replays the responses through `drop_resent_bodies` and returns the unique ones, without bodies.
    """
    warehouse = replay(Warehouse(spark, data_dir), FEED_RESPONSES, drop_resent_bodies)
    deduplicated = warehouse.read(UNIQUE_RESPONSES)
    return deduplicated.select(*FETCH_KEY, "body_sha256", "body_bytes", "response_id")


def _decode_and_classify(responses: DataFrame) -> DataFrame:
    entry, reason = F.col("entry"), F.col("reason")
    is_valid = is_record() & reason.isNull()
    error_reason = F.when(is_record(), record_error_reason()).when(
        entry == FAILED_BODY, entry
    )
    raw_record = F.when(is_record() & ~is_valid, F.struct(*FEED_KEYS.values()))
    section = (
        F.when(is_valid, ARCHIVE).when(entry == EMPTY_BODY, entry).otherwise(QUARANTINE)
    )
    return (
        decode_responses(responses)
        .withColumn("reason", error_reason)
        .select(
            *responses.columns,
            "position",
            "reason",
            raw_record.alias("raw_record"),
            F.when(is_valid, F.struct(*fact_columns())).alias("fact"),
            section.alias("section"),
        )
    )


def _read_decoded_feed(warehouse: Warehouse) -> DataFrame:
    """Read the file sink from its root folder, which skips files from uncommitted batches."""
    schema = _decode_and_classify(
        empty_dataframe(warehouse.spark, FEED_RESPONSES.schema)
    ).schema
    return read_parquet(warehouse.spark, warehouse.root.path(DECODED_FEED), schema)
