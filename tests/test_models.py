"""Test ML model accuracy on held-out years and robustness to degenerate training data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.models import segments
from lendlens.models.planning import borrower_forecast, forecast_borrowers
from lendlens.models.profiles import gender_imputation, loan_size_model
from lendlens.models.segments import district_segments, segment_districts
from lendlens.sources.warehouse import Warehouse
from lendlens.sql import ALL_FACTS
from tests.builders import fact, make_df
from tests.compare import assert_rows_equal, connect_duckdb

SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]


@pytest.mark.parametrize(
    "size, year", [*((size, 2022) for size in SCALE_FACTORS), ("sf0.1", 2021)]
)
def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data, size, year):
    data_dir = str(sample_data / size)
    rows = borrower_forecast(spark, data_dir, year=year).collect()
    monthly_totals = connect_duckdb(data_dir).execute(
        f"""SELECT province, loan_year, loan_month, sum(borrowers) FROM facts_history
        WHERE borrowers > 0 AND loan_month BETWEEN 1 AND 12 AND province <> ''
            AND loan_year BETWEEN 2017 AND {year} GROUP BY ALL"""
    )
    series = defaultdict(dict)
    for province, *year_month, borrowers in monthly_totals.fetchall():
        series[province][tuple(year_month)] = borrowers
    expected = [
        (
            province,
            month,
            totals.get((year, month), 0),
            totals.get((year - 1, month), 0),
        )
        for province, totals in series.items()
        if sum(loan_year < year for loan_year, _ in totals) >= 24
        for month in range(1, 13)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)
    absolute_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert absolute_error < sum(abs(row.baseline - row.actual) for row in rows)


def test_forecast_has_no_data_leakage_from_target_year(spark, sample_data):
    history_df = Warehouse(spark, sample_data / "sf0.01").facts().history
    with_target_year, without_target_year = (
        sorted(forecast_borrowers(df, 2017, 2022).drop("actual").collect())
        for df in (history_df, history_df.filter(F.col("loan_year") < 2022))
    )
    assert with_target_year == without_target_year


def test_forecast_captures_seasonality_and_trend_but_ignores_outlier(spark):
    regular_rows = [
        fact(loan_year=2017 + n, loan_month=month, borrowers=(10 + n) * month)
        for n in range(5)
        for month in range(2, 13)
    ]
    outlier = fact(loan_year=2021, loan_month=3, borrowers=100_000)
    forecast_df = forecast_borrowers(
        make_df(spark, [*regular_rows, outlier]), 2017, 2022
    )
    expected = [(1, 0.0), *((month, 15.0 * month) for month in range(2, 13))]
    assert_rows_equal(forecast_df.select("loan_month", "forecast"), expected)


@pytest.mark.parametrize("size, bound", list(zip(SCALE_FACTORS, (0.75, 0.3, 0.3))))
def test_loan_size_model_outperforms_mean_baseline(spark, sample_data, size, bound):
    data_dir = str(sample_data / size)
    log_size = "ln(disbursed::DOUBLE / borrowers)"
    connection = connect_duckdb(data_dir)
    loan_filter = "borrowers > 0 AND disbursed > 0"
    (mean,) = connection.execute(f"""SELECT avg({log_size}) FROM facts_history
        WHERE {loan_filter} AND loan_year BETWEEN 2017 AND 2022""").fetchone()
    profiles = connection.execute(
        f"""SELECT coalesce(COLUMNS(* EXCLUDE size), ''), count(*), avg(size)
        FROM (SELECT gender, age_band, sector_group, scheme, tenor_band, {log_size} AS size
            FROM facts_current WHERE {loan_filter} AND loan_year = 2023) GROUP BY ALL"""
    )
    rows = loan_size_model(spark, data_dir).collect()
    assert_rows_equal([row[:7] for row in rows], profiles.fetchall())
    squared_error = sum(
        row.row_count * (row.predicted_size - row.actual_size) ** 2 for row in rows
    )
    assert squared_error <= bound * sum(
        row.row_count * (mean - row.actual_size) ** 2 for row in rows
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_gender_imputation_outperforms_class_prior_baseline(spark, sample_data, size):
    data_dir = str(sample_data / size)
    connection = connect_duckdb(data_dir)
    (female_share,) = connection.execute(
        """SELECT avg((gender = 'F')::INT) FROM facts_history
        WHERE borrowers > 0 AND gender IN ('F', 'M') AND loan_year BETWEEN 2017 AND 2022"""
    ).fetchone()
    profiles = connection.execute(
        """SELECT coalesce(scheme, ''), coalesce(sector_group, ''), coalesce(age_band, ''),
            coalesce(financing_band, ''), count(*) FILTER (gender = 'F'),
            count(*) FILTER (gender = 'M'), sum(if(gender IN ('F', 'M'), 0, borrowers))
        FROM facts_current WHERE borrowers > 0 AND loan_year = 2023 GROUP BY ALL"""
    )
    rows = gender_imputation(spark, data_dir).collect()
    assert_rows_equal([row[:7] for row in rows], profiles.fetchall())
    assert all(
        row.imputed_female == row.p_female * row.unknown_borrowers for row in rows
    )

    def sum_squared_errors(predict_proba) -> float:
        return sum(
            row.female_rows * (1 - predict_proba(row)) ** 2
            + row.male_rows * predict_proba(row) ** 2
            for row in rows
        )

    assert sum_squared_errors(lambda row: row.p_female) <= 0.85 * sum_squared_errors(
        lambda row: female_share
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [fact(loan_year=2020)],
        [
            fact(loan_year=2020),
            fact(loan_year=2020, scheme="GROUP", gender="M", disbursed=9),
        ],
        [
            fact(loan_year=2020),
            fact(loan_year=2020, scheme="solo", gender="M", disbursed=9),
        ],
    ],
    ids=[
        "no history",
        "one row",
        "one profile in two spellings",
        "perfectly separable",
    ],
)
def test_predictions_are_finite_for_unseen_labels_and_small_training_sets(
    spark, warehouse_of, history
):
    current = [fact(), fact(scheme="new", age_band=None, gender=None)]
    data_dir = warehouse_of(facts_history=history, facts_current=current).root.location
    sizes = [row.predicted_size for row in loan_size_model(spark, data_dir).collect()]
    assert len(sizes) == 2 and all(map(math.isfinite, sizes))
    probabilities = [
        row.p_female for row in gender_imputation(spark, data_dir).collect()
    ]
    assert len(probabilities) == 2 and all(0 <= p <= 1 for p in probabilities)


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_segments_explain_at_least_half_of_sector_mix_variance(
    spark, sample_data, size
):
    data_dir = str(sample_data / size)
    sector_totals = connect_duckdb(data_dir).execute(
        f"""SELECT province, district, sector_group, sum(borrowers) AS n FROM {ALL_FACTS}
        WHERE borrowers > 0 AND province <> '' AND district <> '' AND sector_group <> ''
        GROUP BY 1, 2, 3 QUALIFY sum(count(*)) OVER (PARTITION BY province, district) >= 20"""
    )
    counts = (
        sector_totals.df()
        .set_index(["province", "district", "sector_group"])
        .n.unstack(fill_value=0)
    )
    mixes = counts.div(counts.sum(axis=1), axis=0)

    rows_by_district = {
        row[:2]: row for row in district_segments(spark, data_dir).collect()
    }
    rows = [rows_by_district.pop(district_key) for district_key in mixes.index]
    assert not rows_by_district and {row.segment for row in rows} == set(range(5))
    assert [row.borrowers for row in rows] == list(counts.sum(axis=1))
    centroids = mixes.groupby(np.array([row.segment for row in rows])).transform("mean")
    distances = np.linalg.norm(mixes - centroids, axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= ((mixes - mixes.mean()) ** 2).to_numpy().sum() / 2


def make_districts_with_mixes(spark, num_mixes: int):
    """Build a facts DataFrame with two districts for each of `num_mixes` sector mixes."""
    rows = [
        fact(district=f"{mix}{suffix}", sector_group=group, borrowers=borrowers)
        for mix in range(num_mixes)
        for suffix in "ab"
        for group, borrowers in (("trade", 1), ("food", 1 + mix))
    ]
    return make_df(spark, rows * 10)


@pytest.mark.parametrize("mixes", [0, 1, 3, 5])
def test_assigns_one_segment_per_mix_when_there_are_few_distinct_mixes(spark, mixes):
    rows = segment_districts(make_districts_with_mixes(spark, mixes)).collect()
    assert_rows_equal(
        [row[3:] for row in rows], [(segment, 0.0) for segment in range(mixes)] * 2
    )


def test_rare_sector_groups_can_determine_segments(spark):
    rows = [
        fact(district=f"{cluster}-{suffix}", sector_group=group, borrowers=borrowers)
        for cluster in range(5)
        for suffix in range(20)
        for group, borrowers in [
            *((f"common {n}", 1000 + (n == suffix)) for n in range(64)),
            (f"rare {cluster}", 900),
        ]
    ]
    assignments = segment_districts(make_df(spark, rows)).collect()
    assert len({(row.district[0], row.segment) for row in assignments}) == 5
    assert max(row.distance for row in assignments) < 1e-4


def test_models_learn_per_label_effects_for_high_cardinality_feature(
    spark, warehouse_of
):
    def make_facts(year: int) -> list[dict]:
        profiles = [
            {"gender": "F", "disbursed": 100},
            {"gender": "M", "disbursed": 10_000},
        ]
        return [
            fact(loan_year=year, sector_group=str(n), **profiles[n % 2])
            for n in range(5000)
        ]

    warehouse = warehouse_of(
        facts_history=make_facts(2022) * 20, facts_current=make_facts(2023)
    )
    size_predictions = loan_size_model(spark, warehouse.root.location).collect()
    assert len(size_predictions) == 5000
    assert (
        max(abs(row.predicted_size - row.actual_size) for row in size_predictions) < 0.2
    )
    gender_predictions = gender_imputation(spark, warehouse.root.location).collect()
    assert max(abs(row.p_female - row.female_rows) for row in gender_predictions) < 0.2


def test_empty_k_means_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_k_means", lambda df, _: df.withColumn("segment", F.lit(1))
    )
    rows = segment_districts(make_districts_with_mixes(spark, 4), segments=3).collect()
    assert {row.segment for row in rows} == {0, 1, 2}


@pytest.mark.parametrize(
    "model", [borrower_forecast, loan_size_model, gender_imputation, district_segments]
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_data, empty_data, model
):
    rows = model(spark, awkward_data).collect()
    assert rows and all(math.isfinite(row[-1]) for row in rows)
    assert model(spark, empty_data).collect() == []
