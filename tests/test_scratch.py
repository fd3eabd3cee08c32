from itertools import repeat

import pytest
from pyspark.sql import DataFrame

from lendlens.sources.files import Folder
from lendlens.sources.scratch import materialize, materialize_steps, get_checkpoint_dir
from tests.compare import assert_rows_equal


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the tables the test has added to the checkpoint directory."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    initial_count = len(checkpoint_dir.glob("*/rows"))
    return lambda: len(checkpoint_dir.glob("*/rows")) - initial_count


def doubled(rows: DataFrame) -> DataFrame:
    return materialize(rows).selectExpr("2 * id AS id")


def test_materialize_steps_retains_only_input_and_latest_result(spark, new_tables):
    input_df = materialize(spark.range(1, 3))
    table_counts = []

    def has_reached_threshold(rows: DataFrame) -> bool:
        table_counts.append(new_tables())
        return rows.filter("id < 8").isEmpty()

    assert_rows_equal(
        materialize_steps(input_df, repeat(doubled), until=has_reached_threshold),
        [(8,), (16,)],
    )
    assert table_counts == [2, 2, 2]
    assert_rows_equal(input_df, [(1,), (2,)])


def test_nested_checkpoints_are_cleaned_up_with_enclosing_step(spark, new_tables):
    steps = [
        doubled,
        lambda rows: materialize_steps(rows, [doubled, doubled]).union(rows),
    ]
    assert_rows_equal(materialize_steps(spark.range(1, 2), steps), [(2,), (8,)])
    assert new_tables() == 1


def test_tables_materialized_after_step_failure_are_not_deleted(spark):
    with pytest.raises(ZeroDivisionError):
        materialize_steps(spark.range(1), [doubled, lambda rows: rows.limit(1 // 0)])
    materialized_df = materialize(spark.range(1, 2))
    assert_rows_equal(materialize_steps(materialized_df, [doubled, doubled]), [(4,)])
    assert_rows_equal(materialized_df, [(1,)])
