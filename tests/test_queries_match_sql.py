"""Check that every query with an exact expected result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lendlens.catalog import discover_queries
from tests.compare import assert_matches_sql, connect_duckdb

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, awkward_data, empty_data):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_data,
        "empty": empty_data,
    }

    def compare(name: str, dataset: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[dataset]),
            get_reference_sql(name),
            data_dirs[dataset],
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_queries_without_exact_results_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "approx_balance_quantiles",
        "approx_outlet_reach",
        "sampled_chart_preview",
        "borrower_forecast",
        "loan_size_model",
        "gender_imputation",
        "district_segments",
        "stream_response_dedup",
        "stream_summary_refresh",
    }


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_data):
    connection = connect_duckdb(awkward_data)
    statements = {
        name: get_reference_sql(name) for name in QUERIES if get_reference_sql(name)
    }
    assert [
        name for name, sql in statements.items() if not connection.sql(sql).fetchall()
    ] == []
