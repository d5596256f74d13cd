"""Tests for approximation error bounds and edge cases in reports and audits."""

from datetime import date

import numpy as np
import pytest

from skyledger.audits import staging
from skyledger.reports import conditions, distributions, series
from skyledger.sources.warehouse import read_table
from tests.support import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    run_sql,
    write_series,
    write_tables,
)


def test_city_sketches_merge_across_arbitrary_months(spark, tmp_path, warehouse_dir):
    january_only = {f"Early {i}": [1] for i in range(6000)}
    both_months = {f"Steady {i}": [1, 1] for i in range(14000)}
    february_only = {f"Late {i}": [None, 1] for i in range(9000)}
    temps = january_only | both_months | february_only
    data_dir = write_series(tmp_path, temps, start=date(2024, 1, 31))
    assert collect_sorted_rows(
        conditions.approx_city_counts(spark, data_dir, warehouse_dir)
    ) == [
        ("Fair", date(2024, 1, 1), 20000, pytest.approx(20000, rel=0.05)),
        ("Fair", date(2024, 2, 1), 23000, pytest.approx(23000, rel=0.05)),
        ("Fair", None, 43000, pytest.approx(29000, rel=0.05)),
    ]
    sketches_df = read_table(spark, warehouse_dir, conditions.CITY_SKETCHES)
    january_row = conditions.merge_monthly_sketches(
        sketches_df.where("month(month_start) = 1")
    ).first()
    assert january_row.approx_cities == pytest.approx(20000, rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = (
        "SELECT country_name, month(full_date) AS month, temp FROM ${measured_readings}"
    )
    groups = run_sql(data_dir, sql).to_pandas().groupby(["country_name", "month"]).temp
    for country, month, n, *estimates in distributions.approx_temp_quantiles(
        spark, data_dir
    ).collect():
        temps = groups.get_group((country, month))
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert (temps < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (temps <= estimate).sum() >= (quantile - 0.01) * n - 1


@pytest.mark.parametrize("retention", [0.05, 0.7, 0.999])
def test_exponential_smoothing_matches_recurrence_over_decades(
    spark, tmp_path, retention
):
    rng = np.random.default_rng(1)
    temps = [None if rng.random() < 0.1 else rng.normal(5, 10) for _ in range(12000)]
    temps[3000:5000] = [None] * 2000
    expected, last_day = [], None
    for day, temp in enumerate(temps):
        if temp is not None:
            decayed_delta = (
                retention ** (day - last_day) * (expected[-1] - temp) if expected else 0
            )
            expected.append(temp + decayed_delta)
            last_day = day
    data_dir = write_series(tmp_path, {"Alba": temps}, start=date(1960, 1, 1))
    smoothed = [
        row[-1]
        for row in collect_sorted_rows(
            series.smoothed_temperature(spark, data_dir, retention)
        )
    ]
    assert smoothed == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("job", [staging.audit_dropped_rows, staging.reading_revisions])
@pytest.mark.usefixtures("as_if_large")
def test_hot_key_splitting_preserves_results(spark, odd_dir, job):
    assert_matches_sql_definition(job, job(spark, odd_dir, rows_per_task=100), odd_dir)


def test_city_names_normalize_only_case_accents_and_spaces(spark, tmp_path):
    names = ["São Luz", "São Luz", "Sa\u0303o  LUZ ", "sao luz", "Sao\tLuz", "Søo Luz"]
    staging_rows = [
        (row_id, name, None, date(2025, 1, 1)) for row_id, name in enumerate(names)
    ]
    variants_df = staging.audit_city_name_variants(
        spark, write_tables(tmp_path, stage_observation=staging_rows)
    )
    assert set(collect_sorted_rows(variants_df)) == {
        (names[0], "sao luz", 2, names[0]),
        (names[2], "sao luz", 1, names[0]),
        (names[3], "sao luz", 1, names[0]),
    }
