from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlens.functions.dates import run_date_parts
from lendlens.operators.merge import (
    insert_missing,
    set_modified_at,
    update_all_rows,
    update_matched,
    upsert,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal

KEY_VALUE_SCHEMA = "key string, value int"

keys = st.sampled_from(["a", "b", "", None])
values = st.none() | st.integers(0, 3)


@given(
    state=st.lists(st.tuples(keys, values), min_size=2, max_size=6),
    updates=st.dictionaries(keys, values, min_size=2),
)
def test_merge_operations_match_reference_and_are_idempotent(spark, state, updates):
    updated_rows = [(key, updates.get(key, value)) for key, value in state]
    new_rows = [
        (key, value) for key, value in updates.items() if key not in dict(state)
    ]
    updates_df = make_df(spark, updates.items(), KEY_VALUE_SCHEMA)
    expected = {
        update_matched: updated_rows,
        upsert: updated_rows + new_rows,
        insert_missing: state + new_rows,
    }
    for merge_fn, expected_rows in expected.items():
        merged_df = merge_fn(
            make_df(spark, state, KEY_VALUE_SCHEMA), updates_df, ["key"]
        )
        assert_rows_equal(merged_df, expected_rows)
        assert_rows_equal(merge_fn(merged_df, updates_df, ["key"]), expected_rows)


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = make_df(spark, [("a", 1, "kept")], f"{KEY_VALUE_SCHEMA}, note string")
    updates_df = make_df(spark, [("a", None), ("b", 2)], KEY_VALUE_SCHEMA)
    assert_rows_equal(
        upsert(target_df, updates_df, ["key"]), [("a", None, "kept"), ("b", 2, None)]
    )


def test_update_all_rows_updates_existing_rows_without_inserting(spark):
    target_df = make_df(spark, [("a", 1), (None, 2)], KEY_VALUE_SCHEMA)
    null_update_df = make_df(spark, [(None,)], "value int")
    assert_rows_equal(
        update_all_rows(target_df, null_update_df), [("a", None), (None, None)]
    )
    assert_rows_equal(
        update_all_rows(target_df, null_update_df, F.col("key") == "a"),
        [("a", None), (None, 2)],
    )
    assert_rows_equal(update_all_rows(target_df.limit(0), null_update_df), [])


def test_update_all_rows_raises_on_multiple_source_rows(spark):
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        updates_df = make_df(spark, [(1,), (2,)], "value int")
        update_all_rows(
            make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), updates_df
        ).collect()


def test_set_modified_at_uses_given_timestamp_or_defaults_to_now(spark):
    df = spark.range(1)
    timestamp = datetime(2023, 3, 26, 2, 30)
    assert set_modified_at(df, timestamp).first().modified_at == timestamp
    assert datetime.now() <= set_modified_at(df).first().modified_at <= datetime.now()


def test_run_date_parts(spark):
    assert_rows_equal(
        spark.range(1).select(*run_date_parts(date(2024, 2, 9))), [("2024-02-09", 2024)]
    )
    assert (
        spark.range(1).select(*run_date_parts()).first().run_year == date.today().year
    )
