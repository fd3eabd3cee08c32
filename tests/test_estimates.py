"""Test that estimates stay within their stated error bounds of exact DuckDB results."""

import math

import pytest

from lendlens.plans.charts import LIVE_CHARTS
from lendlens.reports.estimates import (
    approx_balance_quantiles,
    approx_outlet_reach,
    balance_quantiles,
    outlet_reach,
    outlet_sketches,
    sample_facts,
    sampled_chart_preview,
)
from lendlens.sql import ALL_FACTS, expand_scopes, unpivot_dimensions
from lendlens.tables import FACTS_CURRENT, FACTS_HISTORY
from tests.builders import fact, make_df, settings_changed
from tests.compare import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_data, empty_data):
    paths = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_data,
        "empty": empty_data,
    }
    return paths[request.param]


def test_outlet_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        f"""SELECT coalesce(province, ''), scope, count(*), count(DISTINCT (linkage, district))
        FROM {expand_scopes(ALL_FACTS)} WHERE loan_year IS NOT NULL AND linkage <> '' AND district <> ''
        GROUP BY ALL"""
    )
    estimated = sorted(approx_outlet_reach(spark, data_dir).collect())
    for row, (*key_and_count, outlets) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert list(row[:3]) == key_and_count
        assert abs(row.outlets - outlets) <= max(2, 0.05 * outlets)


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(spark):
    facts = spark.range(600_000).selectExpr(
        "'North' AS province",
        "'Hill' AS district",
        "CAST(id AS STRING) AS linkage",
        "explode(array(2022, 2023)) AS loan_year",
    )
    sketches = outlet_sketches(facts)
    assert all(len(row.sketch) < 17_000 for row in sketches.collect())
    assert [row.outlets for row in outlet_reach(sketches).collect()] == pytest.approx(
        [600_000] * 3, rel=0.03
    )


def test_balance_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        """SELECT coalesce(distributor, ''), coalesce(province, ''),
            list_sort(list(outstanding_disbursed::DOUBLE / active_borrowers))
        FROM outstanding WHERE active_borrowers > 0 AND outstanding_disbursed IS NOT NULL
        GROUP BY ALL"""
    )
    estimated = sorted(approx_balance_quantiles(spark, data_dir).collect())
    for row, (*key, balances) in zip(estimated, sorted(exact.fetchall()), strict=True):
        n = len(balances)
        assert list(row[:3]) == [*key, n]
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            low = max(math.floor((q - 0.001) * n), 1)
            high = min(math.ceil((q + 0.001) * n), n)
            assert balances[low - 1] <= estimate <= balances[high - 1]


def test_balance_quantiles_for_group_spanning_many_partitions(spark):
    pools = spark.range(0, 1_000_000, 1, 16).selectExpr(
        "'Lender' AS distributor",
        "'North' AS province",
        "1 AS active_borrowers",
        "pmod(id * 7919, 1000000) AS outstanding_disbursed",
    )
    estimates = balance_quantiles(pools).first()[3:]
    assert estimates == pytest.approx((500_000, 900_000, 990_000), abs=1000)


def test_chart_preview(spark, data_dir):
    facts_sql = f"(FROM {ALL_FACTS} WHERE borrowers > 0)"
    connection = connect_duckdb(data_dir)
    row_count, total_borrowers, margin = connection.execute(
        f"""SELECT count(*), sum(borrowers), 800 * sqrt(sum(borrowers ** 2)) / sum(borrowers)
        FROM {facts_sql}"""
    ).fetchone()
    exact = connection.execute(
        f"SELECT chart_type, coalesce(label, ''), sum(borrowers) FROM {unpivot_dimensions(facts_sql)} GROUP BY ALL"
    ).fetchall()

    preview = sampled_chart_preview(spark, data_dir).collect()
    shares = {(row.chart_type, row.label): row.share_estimate for row in preview}
    for chart, label, borrowers in exact:
        assert (
            abs(shares.pop((chart, label), 0) - 100 * borrowers / total_borrowers)
            <= margin
        )
    assert not shares
    charts = [
        [row for row in preview if row.chart_type == chart] for chart in LIVE_CHARTS
    ]
    (sample_size,) = {sum(row.sample_rows for row in chart) for chart in charts}
    assert abs(sample_size - row_count / 10) <= 4 * math.sqrt(row_count * 0.09)
    for chart in filter(None, charts):
        assert sum(row.share_estimate for row in chart) == pytest.approx(100)


def test_sample_is_independent_of_file_splits(spark, sample_data):
    path = str(sample_data / "sf0.01")
    unsplit_preview = sampled_chart_preview(spark, path).collect()
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert_rows_equal(sampled_chart_preview(spark, path), unsplit_preview)


def test_duplicate_rows_are_sampled_independently_in_every_partition(
    spark, warehouse_of
):
    warehouse = warehouse_of(facts_history=[fact(loan_year=2021)] * 2000).sandbox()
    warehouse.replace_partitions(
        FACTS_HISTORY, make_df(spark, [fact(loan_year=2022)] * 2000)
    )
    warehouse.replace(FACTS_CURRENT, make_df(spark, [fact()] * 2000))
    sizes = sample_facts(warehouse, 0.1).groupBy("loan_year").count().collect()
    assert [row[1] for row in sizes] == pytest.approx([200] * 3, abs=70)
