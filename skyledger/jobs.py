"""Registry of jobs that can be run from the command line.

Each job takes a Spark session, a data directory and options, and returns a DataFrame.
"""

from __future__ import annotations

from skyledger.audits import coverage, integrity, reconciliation
from skyledger.audits import service as service_audits
from skyledger.audits import staging as staging_audits
from skyledger.dashboard import charts, downloads, filters, previews, read_models
from skyledger.models import climate, effects, faults, forecast, imputation, seasons
from skyledger.plans import (
    admission,
    catch_up,
    dimensions,
    extraction,
    fetching,
    merges,
    reload,
    staging,
)
from skyledger.reports import conditions, distributions, extremes, periods, series
from skyledger.streaming import loads, service, weather

LOADS = (
    fetching.run_requests,
    fetching.fetch_responses,
    reload.daily_load,
    extraction.extract_observations,
    extraction.extract_failures,
    catch_up.ingest_landing_folder,
    staging.stage_refresh,
    staging.stage_refresh_by_run,
    staging.compact_staging,
    staging.unify_city_spellings,
    reload.warehouse_reload,
    reload.strict_reload,
    reload.reload_restart,
    reload.assign_fact_ids,
    dimensions.load_dim_date,
    dimensions.load_dim_country,
    dimensions.load_dim_city,
    dimensions.load_dim_conditions,
    merges.incremental_load,
    merges.merge_fact,
    merges.rolling_window_merge,
    merges.merge_conflicts,
    merges.merge_change_feed,
    catch_up.replay_daily_runs,
    admission.enforce_constraints,
)

DASHBOARD = (
    charts.dashboard_refresh,
    charts.avg_temp_by_city,
    charts.avg_temp_by_date,
    read_models.full_model,
    read_models.dashboard_model,
    read_models.city_lookup,
    filters.filter_choices,
    filters.filtered_readings,
    filters.selection_metrics,
    filters.filter_metrics,
    filters.filter_cube,
    downloads.export_filtered_csv,
    downloads.all_cities_feed,
    previews.table_preview,
    previews.stratified_preview,
)

AUDITS = (
    integrity.audit_unique_keys,
    integrity.audit_orphans,
    integrity.audit_nulls,
    reconciliation.reconcile_reload,
    coverage.audit_missing_days,
    coverage.city_coverage,
    coverage.refetch_plan,
    staging_audits.audit_dropped_rows,
    staging_audits.audit_dimension_conflicts,
    staging_audits.audit_city_name_variants,
    staging_audits.approx_heavy_cities,
    staging_audits.reading_revisions,
    service_audits.fetch_health,
    service_audits.revision_profile,
    service_audits.payload_field_profile,
)

REPORTS = (
    periods.monthly_city_stats,
    periods.year_over_year,
    periods.calendar_rollup,
    periods.weekend_vs_weekday,
    series.moving_average,
    series.fill_missing_days,
    series.smoothed_temperature,
    extremes.largest_daily_swings,
    extremes.temperature_anomalies,
    extremes.hot_spells,
    extremes.record_highs,
    extremes.hottest_cities_per_day,
    conditions.condition_summary,
    conditions.condition_transitions,
    conditions.dominant_condition,
    conditions.condition_parts,
    conditions.approx_city_counts,
    distributions.temp_range_distribution,
    distributions.city_temp_percentiles,
    distributions.approx_temp_quantiles,
    distributions.city_vs_country,
)

MODELS = (
    climate.climate_clusters,
    climate.similar_cities,
    seasons.seasonal_trend_model,
    effects.city_and_day_effects,
    forecast.forecast_next_day,
    forecast.forecast_accuracy,
    imputation.impute_conditions,
    faults.detect_level_shifts,
    faults.detect_faulty_readings,
)

STREAMS = (
    loads.stream_stage_ingest,
    loads.stream_daily_load,
    loads.stream_fact_upsert,
    weather.stream_avg_by_date,
    weather.stream_city_latest,
    weather.stream_record_alerts,
    service.stream_fetch_windows,
    service.stream_outage_sessions,
)

ALL_JOBS = (*LOADS, *DASHBOARD, *AUDITS, *REPORTS, *MODELS, *STREAMS)
