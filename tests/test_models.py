"""Tests for models using NumPy reference results, held-out data and injected faults."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from skyledger.models.climate import climate_clusters, similar_cities
from skyledger.models.effects import city_and_day_effects
from skyledger.models.faults import detect_faulty_readings, detect_level_shifts
from skyledger.models.forecast import forecast_accuracy, forecast_next_day
from skyledger.models.imputation import impute_conditions
from skyledger.models.seasons import seasonal_trend_model
from tests.support import collect_sorted_rows, run_sql, write_series, write_tables

START = date(2024, 1, 1)

PROFILES_SQL = """
SELECT city_name, list(mean ORDER BY month) AS profile
FROM (
    SELECT city_name, month(full_date) AS month, avg(temp) AS mean
    FROM ${measured_readings} GROUP BY 1, 2
)
GROUP BY city_name HAVING count(*) = 12 ORDER BY city_name
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_profiles(folder):
    profiles = run_sql(folder, PROFILES_SQL).to_pydict()
    return profiles["city_name"], np.array(profiles["profile"])


def make_correlated_temps(num_cities=8, num_days=366):
    """Generate synthetic city temperatures with shared seasonality and daily variation."""
    rng = np.random.default_rng(1)
    baseline = 15 + 10 * np.sin(np.arange(num_days) / 58) + rng.normal(0, 2, num_days)
    return {
        f"City {i}": baseline + i + rng.normal(0, 1, num_days)
        for i in range(num_cities)
    }


def test_climate_clusters_are_compact_and_converged(spark, data_dir):
    names, profiles = query_profiles(data_dir)
    actual_names, actual_profiles, clusters, distances = zip(
        *collect_sorted_rows(climate_clusters(spark, data_dir))
    )
    assert list(actual_names) == names and np.array(actual_profiles) == pytest.approx(
        profiles
    )
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [profiles[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(names)), clusters], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.99
    assert (
        np.square(distances).sum()
        <= np.square(profiles - profiles.mean(axis=0)).sum() / 4
    )


def test_similar_cities_approximate_nearest_neighbours(spark, data_dir):
    names, profiles = query_profiles(data_dir)
    distances = np.linalg.norm(profiles[:, None] - profiles, axis=2)
    neighbours = collect_sorted_rows(similar_cities(spark, data_dir))
    assert [row[:2] for row in neighbours] == [
        (name, rank) for name in names for rank in range(1, 6)
    ]
    for name, rank, neighbour, distance in neighbours:
        city_distances = distances[names.index(name)]
        assert neighbour != name and distance == pytest.approx(
            city_distances[names.index(neighbour)], abs=1e-9
        )
        assert distance <= 1.1 * np.sort(city_distances)[rank] + 1e-9


def test_seasonal_model_matches_least_squares_fit(spark, data_dir):
    readings = run_sql(
        data_dir, "SELECT city_name, full_date, temp FROM ${measured_readings}"
    )
    expected = {}
    for name, city_pdf in readings.to_pandas().groupby("city_name"):
        if len(city_pdf) >= 365:
            t = (
                np.array([(full_date - START).days for full_date in city_pdf.full_date])
                / 365.25
            )
            design_matrix = np.column_stack(
                [t**0, t, np.sin(math.tau * t), np.cos(math.tau * t)]
            )
            coefficients = np.linalg.lstsq(design_matrix, city_pdf.temp)[0]
            rmse = math.sqrt(
                np.mean((design_matrix @ coefficients - city_pdf.temp) ** 2)
            )
            expected[name] = pytest.approx(
                [len(city_pdf), *coefficients, rmse], abs=1e-6
            )
    actual = {
        name: values
        for name, *values in seasonal_trend_model(spark, data_dir).collect()
    }
    assert expected and actual == expected


def test_city_offset_is_unbiased_for_summer_only_readings(spark, tmp_path):
    temps = {
        "All year": [0, 0, 20, 20],
        "Likewise": [0, 0, 20, 20],
        "Summer": [None, None, 17],
    }
    effects = collect_sorted_rows(
        city_and_day_effects(spark, write_series(tmp_path, temps)), "city_offset"
    )
    assert effects[0][0] - effects[1][0] == pytest.approx(-3)


def test_forecast_outperforms_persistence_baseline(spark, sample_dir):
    forecasts_pdf = forecast_next_day(spark, sample_dir).toArrow().to_pandas()
    predictions = forecasts_pdf.predicted_temp, forecasts_pdf.previous_temp
    maes = [
        (prediction - forecasts_pdf.temp).abs().mean() for prediction in predictions
    ]
    assert maes[0] < maes[1]
    _, counts, *country_maes = zip(*forecast_accuracy(spark, sample_dir).collect())
    assert np.average(country_maes, axis=1, weights=counts) == pytest.approx(maes)


def test_forecast_has_no_lookahead_leakage(spark, tmp_path):
    def collect_forecasts(subdir, temps):
        forecasts_df = forecast_next_day(spark, write_series(tmp_path / subdir, temps))
        return collect_sorted_rows(
            forecasts_df.where(forecasts_df.full_date <= START + timedelta(300)),
            "predicted_temp",
        )

    original = make_correlated_temps()
    altered = make_correlated_temps()
    for temps in altered.values():
        temps[300:] += 9
    assert (
        collect_forecasts("honest", original)
        == collect_forecasts("altered", altered)
        != []
    )


def test_forecasts_are_finite_without_training_data(spark, tmp_path):
    input_dir = write_series(
        tmp_path, {"Alba": [5, 6, None, 7, 8]}, start=date(2024, 11, 1)
    )
    assert collect_sorted_rows(
        forecast_next_day(spark, input_dir), "predicted_temp"
    ) == [(5.0,), (7.0,)]


def test_imputation_meets_minimum_accuracy_on_held_out_rows(spark, sample_dir):
    labelled_rows = (
        impute_conditions(spark, sample_dir).where("conditions IS NOT NULL").collect()
    )
    assert (
        np.mean([row.conditions == row.predicted_condition for row in labelled_rows])
        >= 0.6
    )


def test_imputation_falls_back_to_tokens_then_temperature_then_mode(spark, tmp_path):
    train_rows = [(25.0, "Bright", "Long sunny spells")] * 5 + [
        (-8.0, "Snow", "Thick flakes")
    ] * 3
    test_rows = [
        (25.0, "Secret", "A few flakes."),
        (-7.0, None, "?"),
        (math.nan, None, None),
    ]
    rows = [(date(2025, 1, 1), *row) for row in train_rows]
    rows += [(date(2025, 2, 1), *row) for row in test_rows]
    staging_rows = [(row_id, "Alba", None, *row) for row_id, row in enumerate(rows)]
    predictions_df = impute_conditions(
        spark, write_tables(tmp_path, stage_observation=staging_rows)
    )
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == [
        "Snow",
        "Snow",
        "Bright",
    ]


def test_detects_injected_level_shift(spark, tmp_path):
    temps = make_correlated_temps()
    temps["City 7"][200:] += 6
    shifts_df = detect_level_shifts(spark, write_series(tmp_path, temps))
    *other_shifts, top_shift = shifts_df.orderBy("score").collect()
    assert (top_shift.city_name, top_shift.shift_date) == (
        "City 7",
        START + timedelta(200),
    )
    assert top_shift.temp_shift == pytest.approx(6, abs=0.5)
    assert top_shift.score > 20 * other_shifts[-1].score


def test_detects_injected_faults_and_ignores_cold_snap(spark, tmp_path):
    temps = make_correlated_temps()
    true_temp = temps["City 1"][40]
    temps["City 1"][40] = true_temp * 1.8 + 32
    temps["City 2"][100:130] = -99.9
    temps["City 3"][200] -= 25
    for city_temps in temps.values():
        city_temps[250] -= 16
    faults_df = detect_faulty_readings(spark, write_series(tmp_path, temps))
    assert collect_sorted_rows(faults_df.groupBy("city_name", "fault").count()) == [
        ("City 1", "fahrenheit", 1),
        ("City 2", "placeholder", 30),
        ("City 3", "spike", 1),
    ]
    assert faults_df.where(
        "fault = 'fahrenheit'"
    ).first().suggested_temp == pytest.approx(true_temp)
