"""Tests for loads, audits, filters and reports on a small warehouse with hand-computed results."""

import math
from datetime import date

import pytest

from skyledger.audits import coverage, integrity, reconciliation, service
from skyledger.audits import staging as staging_audits
from skyledger.dashboard import filters, read_models
from skyledger.plans import admission, fetching, merges, reload, staging
from skyledger.reports import conditions, distributions, extremes, periods
from tests.support import (
    day,
    make_response,
    collect_sorted_rows,
    write_series,
    write_tables,
)

LAST_YEAR = date(2023, 1, 7)
FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
JANUARY_23 = date(2023, 1, 1)
JANUARY_24 = date(2024, 1, 1)
FIRST_RUN = date(2025, 3, 1)
LATER_RUN = date(2025, 3, 11)
MISTY = "Mist, Fair"

TABLES = {
    "dim_date": [
        (1, LAST_YEAR, 2023, 1, 7, 6, True),
        (2, FRIDAY, 2024, 1, 5, 5, False),
        (3, SATURDAY, 2024, 1, 6, 6, True),
    ],
    "dim_country": [(1, "North")],
    "dim_city": [(1, "Alba", 1), (2, "Brava", 1), (3, "Cinza", 9)],
    "dim_conditions": [(1, "Fair", "sun"), (2, MISTY)],
    # The last two facts are excluded from readings: unknown country and unknown condition.
    "fact_observation": [
        (1, 1, 1, 1, 4.0),
        (2, 2, 1, 1, 10.0),
        (3, 3, 1, 2, 20.0),
        (4, 2, 2, 1, 16.0),
        (5, 3, 2, 1, math.nan),
        (6, 2, 3, 1, 30.0),
        (7, 1, 2, 8, None),
    ],
    "stage_observation": [
        (1, "Alba", "North", FRIDAY, 11.0, "Fair", "sun"),
        (2, "Alba", "South", FRIDAY, 10.0, "Fair", "haze"),
        (3, "Alba", "North", SATURDAY, 21.0, "Fair"),
        (4, "Alba", "North", SATURDAY, None, "Fair"),
        (5, "Cinza", "North", SATURDAY, 5.0, "Fair"),
        (6, "Brava", None, SATURDAY, math.nan, "Fair"),
    ],
    "tracked_cities": [("Alba",), ("Alba",), ("Never answered",)],
    "api_responses": [
        make_response(1, [day("2025-03-01", 20)]),
        make_response(1, [day("2025-03-01", 20)]),
        make_response(2, "busy", city="Never answered", status=503),
        make_response(
            3, [day("2025-03-01", 23), {"datetime": None}], run_date=LATER_RUN
        ),
    ],
    "dashboard_filters": [
        (1,),
        (2, []),
        (3, ["Fair"], ["North"], None, ["10–20°C"]),
        (4, None, None, ["Brava", "Brava"], ["Unknown"]),
        (5,),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a helper that runs a job on TABLES and collects the selected rows and columns."""
    data_dir = write_tables(tmp_path_factory.mktemp("small"), **TABLES)

    def round_floats(row):
        return tuple(
            round(value, 3) if isinstance(value, float) else value for value in row
        )

    def run_job(job, *columns, where="true"):
        return list(
            map(
                round_floats,
                collect_sorted_rows(job(spark, data_dir).filter(where), *columns),
            )
        )

    return run_job


def test_merge_change_feed_contains_only_changed_rows(result):
    assert result(merges.merge_change_feed) == [
        (3, 1, "update", 3, 3, 20, 21, 2, 1),
        (3, 3, "insert", 5, None, None, 5, None, 1),
    ]


def test_compaction_keeps_latest_row_even_with_null_temperature(result):
    latest_rows = result(
        staging.compact_staging, "id", "temp", "version_count", where="city = 'Alba'"
    )
    assert latest_rows == [(2, 10, 2), (4, None, 2)]


def test_fact_ids_are_ordered_by_date_then_city(result):
    saturday_rows = [
        (SATURDAY, city, fact_id)
        for fact_id, city in enumerate(["Alba", "Brava", "Cinza"], 2)
    ]
    assert result(reload.assign_fact_ids) == [(FRIDAY, "Alba", 1), *saturday_rows]


def test_strict_reload_loads_only_deduplicated_batch(result):
    assert result(reload.strict_reload) == [
        ("as_staged", "refused", 1, 3, 7, 16),
        ("compacted", "loaded", 0, 2, 2, 7.5),
    ]


def test_reload_reconciliation_reports_facts_missing_from_staging(result):
    assert result(reconciliation.reconcile_reload) == [
        ("Alba", 1, 0, 1, 1, LAST_YEAR, LAST_YEAR),
        ("Brava", 3, 0, 0, 0, LAST_YEAR, SATURDAY),
        ("Cinza", 1, 1, 0, 0, FRIDAY, FRIDAY),
    ]


def test_city_rejection_cascades_to_facts(result):
    assert result(admission.enforce_constraints, where="outcome != 'admitted'") == [
        ("dim_city", 3, "missing_country"),
        ("fact_observation", 6, "missing_city"),
        ("fact_observation", 7, "missing_condition"),
    ]


def test_each_tracked_city_is_requested_once(result):
    window = date(2025, 3, 21), date(2025, 3, 25)
    assert result(fetching.run_requests) == [
        ("Alba", *window),
        ("Never answered", *window),
    ]


def test_only_staging_has_duplicate_keys(result):
    violations = result(integrity.audit_unique_keys, where="repeated_keys > 0")
    assert violations == [("stage_observation", "city,date", 6, 2, 2)]


def test_orphan_audit_checks_only_direct_foreign_keys(result):
    assert result(integrity.audit_orphans) == [
        ("dim_city", "country_id", 3, 9),
        ("fact_observation", "condition_id", 7, 8),
    ]


def test_nulls_and_nans_are_counted_separately(result):
    assert result(integrity.audit_nulls, where="column_name IN ('temp', 'city')") == [
        ("fact_observation", "temp", False, 7, 1, 1),
        ("stage_observation", "city", True, 6, 0, 0),
        ("stage_observation", "temp", False, 6, 1, 1),
    ]


def test_conflicting_attributes_are_reported_with_shares(result):
    assert result(staging_audits.audit_dimension_conflicts) == [
        ("city", "Alba", "North", 3, 0.75),
        ("city", "Alba", "South", 1, 0.25),
        ("condition", "Fair", "haze", 1, 0.5),
        ("condition", "Fair", "sun", 1, 0.5),
    ]


def test_heavy_hitter_cities_include_row_counts(result):
    heavy_hitters = result(staging_audits.approx_heavy_cities)
    assert heavy_hitters == [("Alba", 4, 6), ("Brava", 1, 6), ("Cinza", 1, 6)]


def test_fetch_health_deduplicates_calls_and_counts_missing_cities_per_run(result):
    health = result(service.fetch_health)
    assert health == [(FIRST_RUN, 2, 1, 1, 1, 503), (LATER_RUN, 1, 0, 1, 1, None)]


def test_payload_fields_are_counted_by_type(result):
    assert result(service.payload_field_profile, where="field_name = 'datetime'") == [
        (FIRST_RUN, "datetime", "string", 1, 1),
        (LATER_RUN, "datetime", "null", 1, 0.5),
        (LATER_RUN, "datetime", "string", 1, 0.5),
    ]


def test_late_revision_outside_window_is_reported(result):
    assert result(service.revision_profile) == [(10, 1, 1, 3, 3)]


def test_coverage_includes_tracked_city_without_history(result):
    assert result(coverage.city_coverage, where="city_name > 'C'") == [
        ("Cinza", False, FRIDAY, FRIDAY, 1, 0, 0),
        ("Never answered", True, None, None, 0, 0, 0),
    ]


def test_full_model_excludes_facts_with_unmatched_dimensions(result):
    assert result(
        read_models.full_model, where="year = 2023 OR city_name = 'Cinza'"
    ) == [(LAST_YEAR, 2023, 1, 7, 6, True, "Alba", "North", "Fair", "sun", 4, None)]


def test_filter_choices_include_only_values_in_readings(result):
    choices = [choice for _, choice in result(filters.filter_choices)]
    ranges = ["10–20°C", "20–30°C", "<10°C", "Unknown"]
    assert choices == ["Alba", "Brava", "Fair", MISTY, "North", *ranges]


def test_metrics_are_computed_for_every_saved_filter(result):
    assert result(filters.filter_metrics) == [
        (1, 2, 5, 12.5, "12.50"),
        (2, 0, 0, None, "–"),
        (3, 2, 2, 13, "13.00"),
        (4, 1, 1, None, "nan"),
        (5, 2, 5, 12.5, "12.50"),
    ]


def test_cube_totals_count_distinct_cities(result):
    assert result(
        filters.filter_cube, where="country_name IS NULL AND temp_range IS NULL"
    ) == [
        ("Fair", None, None, 2, 4, 10),
        (MISTY, None, None, 1, 1, 20),
        (None, None, None, 2, 5, 12.5),
    ]


def test_monthly_stddev_is_null_for_single_reading(result):
    assert result(periods.monthly_city_stats, where="year(month_start) = 2024") == [
        ("Alba", JANUARY_24, 2, 15, 10, 20, 7.071),
        ("Brava", JANUARY_24, 1, 16, 16, 16, None),
    ]


def test_rollup_subtotals_average_readings_not_group_means(result):
    assert result(periods.calendar_rollup, where="depth IN (0, 2)") == [
        (0, None, None, None, 4, 2, 12.5),
        (2, "North", 2023, None, 1, 1, 4),
        (2, "North", 2024, None, 3, 2, 15.333),
    ]


def test_year_over_year_compares_same_month_of_previous_year(result):
    assert result(periods.year_over_year) == [
        ("Alba", JANUARY_23, 4, None, None),
        ("Alba", JANUARY_24, 15, 4, 11),
        ("Brava", JANUARY_24, 16, None, None),
    ]


def test_weekend_difference_is_null_without_weekend_readings(result):
    comparison = result(periods.weekend_vs_weekday)
    assert comparison == [("Alba", 2, 12, 1, 10, 2), ("Brava", 0, None, 1, 16, None)]


def test_condition_summary_counts_readings_with_missing_temperature(result):
    summary = result(conditions.condition_summary)
    assert summary == [("Fair", 4, 2, 0.8, 10, 4, 16), (MISTY, 1, 1, 0.2, 20, 20, 20)]


def test_transitions_require_consecutive_days(result):
    transitions = result(conditions.condition_transitions)
    assert transitions == [
        ("North", "Fair", "Fair", 1, 0.5),
        ("North", "Fair", MISTY, 1, 0.5),
    ]


def test_dominant_condition_breaks_ties_by_name(result):
    dominant = result(conditions.dominant_condition, where="year(month_start) = 2024")
    assert dominant == [
        ("Alba", JANUARY_24, "Fair", 1, 0.5),
        ("Brava", JANUARY_24, "Fair", 2, 1),
    ]


def test_compound_condition_counts_toward_each_component(result):
    components = result(
        conditions.condition_parts, where="city_name = 'Alba' AND year = 2024"
    )
    assert components == [("Alba", 2024, "Fair", 2, 1), ("Alba", 2024, "Mist", 1, 0.5)]


def test_temperature_distribution_includes_empty_buckets(result):
    shares = dict(result(distributions.temp_range_distribution, "temp_range", "share"))
    assert shares == {
        "Unknown": 0.2,
        "<10°C": 0.2,
        "10–20°C": 0.4,
        "20–30°C": 0.2,
        "≥30°C": 0,
    }


def test_city_vs_country_uses_only_days_with_peer_readings(result):
    comparison = result(distributions.city_vs_country)
    assert comparison == [
        ("Alba", "North", 1, -6, None),
        ("Brava", "North", 1, 6, None),
    ]


def test_hottest_cities_exclude_missing_temperatures(result):
    assert result(
        extremes.hottest_cities_per_day, "full_date", "temp_rank", "city_name"
    ) == [
        (LAST_YEAR, 1, "Alba"),
        (FRIDAY, 1, "Brava"),
        (FRIDAY, 2, "Alba"),
        (SATURDAY, 1, "Alba"),
    ]


def test_anomaly_detection_requires_twenty_readings_per_month(spark, tmp_path):
    data_dir = write_series(
        tmp_path, {"Alba": [0] * 24 + [25], "Brava": [0] * 18 + [25]}
    )
    anomalies = collect_sorted_rows(extremes.temperature_anomalies(spark, data_dir))
    assert [row[:2] for row in anomalies] == [("Alba", date(2024, 1, 25))]
    assert anomalies[0][2:] == pytest.approx((25, 1, 5, 4.8))
