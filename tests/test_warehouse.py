from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendlens.sources.files import Folder
from lendlens.sources.scratch import materialize, get_checkpoint_dir
from lendlens.sources.warehouse import ConcurrentModificationError, Warehouse
from lendlens.tables import FACTS_HISTORY, JOB_FLAGS, Table
from tests.builders import fact, make_df
from tests.compare import assert_rows_equal

NOTES_TABLE = Table("notes")


def make_job_flags(spark, *names):
    return make_df(spark, [(name, "0") for name in names], JOB_FLAGS.schema)


def years(warehouse):
    return warehouse.read(FACTS_HISTORY).select("loan_year", "borrowers")


def test_reads_have_snapshot_isolation(spark, warehouse_of):
    warehouse = warehouse_of(job_flags=[("old", "0")])
    snapshot_df = warehouse.read(JOB_FLAGS)
    warehouse.replace(JOB_FLAGS, make_job_flags(spark, "new"))
    assert_rows_equal(snapshot_df, [("old", "0")])
    assert_rows_equal(
        Warehouse(spark, warehouse.root.location).read(JOB_FLAGS), [("new", "0")]
    )


def test_write_is_atomic_when_last_task_fails(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.replace(NOTES_TABLE, spark.range(2))
    failing_df = spark.range(0, 4000, 1, 4).filter(
        F.assert_true(F.col("id") < 3999).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace(NOTES_TABLE, failing_df)
    assert_rows_equal(warehouse.read(NOTES_TABLE), [(0,), (1,)])


def test_rejected_load_is_not_committed_and_is_listed_for_cleanup(spark, warehouse_of):
    def reject(staged_df):
        raise ValueError(staged_df.count())

    warehouse = warehouse_of()
    warehouse.replace(NOTES_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="5"):
        warehouse.replace(NOTES_TABLE, spark.range(5), check=reject)
    assert warehouse.read(NOTES_TABLE).count() == 1
    assert [spark.read.parquet(load).count() for load in warehouse.unused_loads()] == [
        5
    ]


def test_write_from_stale_version_raises_concurrent_modification_error(
    spark, warehouse_of
):
    warehouse = warehouse_of()
    version = warehouse.version(JOB_FLAGS)
    warehouse.replace(JOB_FLAGS, make_job_flags(spark, "first"), after=version)
    with pytest.raises(ConcurrentModificationError):
        warehouse.replace(JOB_FLAGS, make_job_flags(spark, "second"), after=version)
    assert_rows_equal(warehouse.read(JOB_FLAGS), [("first", "0")])


def test_update_retries_on_write_conflict(spark, warehouse_of):
    warehouse = warehouse_of()

    def add_flag_with_conflict(current_df):
        if not warehouse.version(JOB_FLAGS).number:
            warehouse.replace(JOB_FLAGS, make_job_flags(spark, "theirs"))
        return current_df.union(make_job_flags(spark, "mine"))

    warehouse.update(JOB_FLAGS, add_flag_with_conflict)
    assert_rows_equal(
        warehouse.read(JOB_FLAGS), make_job_flags(spark, "theirs", "mine")
    )


def test_replace_partitions_preserves_other_partitions(spark, warehouse_of):
    warehouse = warehouse_of(
        facts_history=[fact(loan_year=y) for y in (2021, 2022, None)]
    )
    new_rows = [fact(loan_year=year, borrowers=2) for year in (2022, 2023)]
    warehouse.replace_partitions(FACTS_HISTORY, make_df(spark, new_rows))
    assert_rows_equal(years(warehouse), [(None, 1), (2021, 1), (2022, 2), (2023, 2)])

    null_year_df = make_df(spark, [fact(loan_year=None, borrowers=3)])
    warehouse.replace_partitions(FACTS_HISTORY, null_year_df, emptied=[2021, 2023])
    assert_rows_equal(years(warehouse), [(None, 3), (2022, 2)])


def test_append_accumulates_rows_and_records_latest_tag(spark, warehouse_of):
    warehouse = warehouse_of()
    for n in range(6):
        warehouse.append(NOTES_TABLE, spark.range(n, n + 1, 1, 1), tag=f"note {n}")
        assert warehouse.version(NOTES_TABLE).tag == f"note {n}"
    assert_rows_equal(warehouse.read(NOTES_TABLE), spark.range(6))


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, warehouse_of):
    warehouse = warehouse_of()
    with pytest.raises(LookupError, match="notes"):
        warehouse.read(NOTES_TABLE)
    assert warehouse.read_or_empty(NOTES_TABLE, like=spark.range(3)).collect() == []


def test_sandbox_starts_from_latest_version_and_leaves_source_files_unchanged(
    spark, warehouse_of
):
    warehouse = warehouse_of(facts_history=[fact(loan_year=2020)])
    warehouse.replace(
        FACTS_HISTORY, make_df(spark, [fact(loan_year=2021)]).withColumn("n", F.lit(1))
    )
    files = sorted(Path(warehouse.root.location).rglob("*"))

    sandbox = warehouse.sandbox()
    sandbox.replace_partitions(FACTS_HISTORY, make_df(spark, [fact(loan_year=2022)]))
    assert_rows_equal(years(sandbox), [(2021, 1), (2022, 1)])
    assert sorted(Path(warehouse.root.location).rglob("*")) == files


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("a/marker", "één")
    with pytest.raises(FileExistsError):
        folder.create("a/marker", "twee")
    assert folder.read_text("a/marker") == "één"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_get_checkpoint_dir_raises_when_unset_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
