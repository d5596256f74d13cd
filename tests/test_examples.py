"""Test reports against hand-calculated results for one short time series."""

import math
from datetime import date

import pytest

from skyledger.audits.coverage import city_coverage, refetch_plan
from skyledger.reports import distributions, extremes, series
from tests.support import collect_sorted_rows, write_series, write_tables

# January 1 to 10: the 5th has no reading, and the 6th has a NaN temperature.
TEMPS = [28, 30, 32, 32, None, math.nan, 35, 35, 10, 36]


def january(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Provide a function that runs a job on the series and returns rows without the city name."""
    history_path = tmp_path_factory.mktemp("history")
    write_series(history_path, {"Alba": TEMPS})
    data_dir = write_tables(history_path, tracked_cities=[("Alba",)])
    return lambda job, **options: [
        row[1:] for row in collect_sorted_rows(job(spark, data_dir, **options))
    ]


def test_moving_average_uses_fewer_readings_after_gap(report):
    rows_around_gap = report(series.moving_average)[3:5]
    assert rows_around_gap == [(january(4), 32, 4, 30.5), (january(7), 35, 3, 33)]


def test_missing_days_are_linearly_interpolated(report):
    interpolated_rows = [row for row in report(series.fill_missing_days) if row[-1]]
    assert interpolated_rows == [(january(5), 33, True), (january(6), 34, True)]


def test_gap_ends_hot_spell(report):
    assert report(extremes.hot_spells) == [(january(2), january(4), 3, 32, january(3))]


def test_record_highs_exclude_ties(report):
    assert report(extremes.record_highs) == [
        (january(2), 30, 28, january(1)),
        (january(3), 32, 30, january(2)),
        (january(7), 35, 32, january(3)),
        (january(10), 36, 35, january(7)),
    ]


def test_daily_swings_exclude_changes_across_gaps(report):
    assert report(extremes.largest_daily_swings) == [
        (1, january(10), 10, 36, 26),
        (2, january(9), 35, 10, -25),
        (3, january(2), 28, 30, 2),
    ]


def test_percentiles_are_interpolated(report):
    assert report(distributions.city_temp_percentiles) == [
        pytest.approx((8, 22.6, 32, 35.3))
    ]


def test_coverage_counts_days_without_temperature_as_missing(report):
    assert report(city_coverage) == [(True, january(1), january(10), 8, 2, 2)]


def test_refetch_plan_splits_gaps_into_five_day_batches(report):
    assert report(refetch_plan, last_date=january(17)) == [
        (january(5), january(6), 2),
        (january(11), january(15), 5),
        (january(16), january(17), 2),
    ]
