"""Tests that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from slotcast.queries import (
    bookings,
    bookings_sql,
    demand,
    demand_sql,
    forecasts,
    forecasts_sql,
    inputs,
    inputs_sql,
    streams,
    streams_sql,
    zones,
    zones_sql,
)
from tests.comparison import assert_same_table, run_sql

SQL_BY_QUERY = {
    inputs.table_profile: inputs_sql.TABLE_PROFILE,
    bookings.basic_cleanup: bookings_sql.BASIC_CLEANUP,
    bookings.clean_bookings: bookings_sql.CLEAN_BOOKINGS,
    bookings.resume_cleaning: bookings_sql.RESUME_CLEANING,
    bookings.incremental_cleaning: bookings_sql.CLEAN_BOOKINGS,
    bookings.clean_by_time_frames: bookings_sql.CLEAN_BY_TIME_FRAMES,
    bookings.rejected_bookings: bookings_sql.REJECTED_BOOKINGS,
    bookings.sorted_booking_export: bookings_sql.SORTED_BOOKING_EXPORT,
    bookings.preview_bookings: bookings_sql.PREVIEW_BOOKINGS,
    bookings.duplicate_bookings: bookings_sql.DUPLICATE_BOOKINGS,
    bookings.booking_log_profile: bookings_sql.BOOKING_LOG_PROFILE,
    bookings.cleaning_funnel: bookings_sql.CLEANING_FUNNEL,
    bookings.booking_gaps: bookings_sql.BOOKING_GAPS,
    bookings.gap_histogram: bookings_sql.GAP_HISTOGRAM,
    bookings.short_distance_histogram: bookings_sql.SHORT_DISTANCE_HISTOGRAM,
    bookings.trip_distances: bookings_sql.TRIP_DISTANCES,
    bookings.rides_outside_region: bookings_sql.RIDES_OUTSIDE_REGION,
    bookings.geofence_audit: bookings_sql.GEOFENCE_AUDIT,
    bookings.rider_rule_report: bookings_sql.RIDER_RULE_REPORT,
    bookings.demand_inflation: bookings_sql.DEMAND_INFLATION,
    bookings.threshold_sensitivity: bookings_sql.THRESHOLD_SENSITIVITY,
    bookings.approx_heavy_riders: bookings_sql.HEAVY_RIDERS,
    zones.refine_zones: zones_sql.REFINE_ZONES,
    zones.demand_grid: zones_sql.DEMAND_GRID,
    zones.demand_counts: zones_sql.DEMAND_COUNTS,
    zones.assign_zones: zones_sql.ASSIGN_ZONES,
    zones.zone_pair_distances: zones_sql.ZONE_PAIR_DISTANCES,
    zones.zone_spacing: zones_sql.ZONE_SPACING,
    zones.zone_flows: zones_sql.ZONE_FLOWS,
    zones.zone_net_flow: zones_sql.ZONE_NET_FLOW,
    zones.service_area_counts: zones_sql.SERVICE_AREA_COUNTS,
    zones.expansion_areas: zones_sql.EXPANSION_AREAS,
    demand.grid_completeness: demand_sql.GRID_COMPLETENESS,
    demand.repair_demand_grid: demand_sql.REPAIR_DEMAND_GRID,
    demand.lag_features: demand_sql.LAG_FEATURES,
    demand.training_sets: demand_sql.TRAINING_SETS,
    demand.refresh_lag_features: demand_sql.LAG_FEATURES,
    demand.merge_recent_demand: demand_sql.MERGE_RECENT_DEMAND,
    demand.apply_predictions: demand_sql.APPLY_PREDICTIONS,
    demand.split_coverage: demand_sql.SPLIT_COVERAGE,
    demand.weekly_demand_profile: demand_sql.WEEKLY_DEMAND_PROFILE,
    demand.monthly_demand_trend: demand_sql.MONTHLY_DEMAND_TREND,
    demand.peak_slots: demand_sql.PEAK_SLOTS,
    demand.demand_decomposition: demand_sql.DEMAND_DECOMPOSITION,
    demand.demand_surges: demand_sql.DEMAND_SURGES,
    demand.demand_drift: demand_sql.DEMAND_DRIFT,
    demand.demand_acf: demand_sql.DEMAND_ACF,
    demand.zone_demand_correlation: demand_sql.ZONE_DEMAND_CORRELATION,
    forecasts.forecast_demand: forecasts_sql.FORECAST_DEMAND,
    forecasts.forecast_calendar_week: forecasts_sql.FORECAST_CALENDAR_WEEK,
    forecasts.forecast_recursive_day: forecasts_sql.FORECAST_RECURSIVE_DAY,
    forecasts.forecast_with_fallback: forecasts_sql.FORECAST_WITH_FALLBACK,
    forecasts.forecast_at_points: forecasts_sql.FORECAST_AT_POINTS,
    forecasts.allocate_fleet: forecasts_sql.FLEET_ALLOCATION,
    forecasts.score_history: forecasts_sql.SCORE_HISTORY,
    forecasts.saved_model_metrics: forecasts_sql.SAVED_MODEL_METRICS,
    forecasts.forecast_backtest: forecasts_sql.FORECAST_BACKTEST,
    forecasts.baseline_errors: forecasts_sql.BASELINE_ERRORS,
    forecasts.forecast_intervals: forecasts_sql.FORECAST_INTERVALS,
    forecasts.issued_forecast_accuracy: forecasts_sql.ISSUED_FORECAST_ACCURACY,
    streams.stream_dedup_bookings: streams_sql.LATEST_COPIES,
    streams.stream_booking_bursts: streams_sql.BOOKING_BURSTS,
    streams.stream_demand_counts: streams_sql.DEMAND_COUNTS,
    streams.stream_closed_slots: streams_sql.CLOSED_SLOTS,
    streams.stream_rolling_forecast: streams_sql.ROLLING_FORECAST,
    streams.stream_forecast_errors: streams_sql.FORECAST_ERRORS,
}

LOOKUP_QUERIES = [
    bookings.duplicate_bookings,
    bookings.incremental_cleaning,
    bookings.clean_by_time_frames,
    zones.service_area_counts,
    zones.expansion_areas,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, query):
    assert_same_table(query(spark, odd_dir), run_sql(SQL_BY_QUERY[query], odd_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(query(spark, empty_dir), run_sql(SQL_BY_QUERY[query], empty_dir))


@pytest.mark.parametrize("query", LOOKUP_QUERIES, ids=name_of)
def test_matches_sql_without_broadcast_joins(spark, odd_dir, no_broadcasts, query):
    assert_same_table(query(spark, odd_dir), run_sql(SQL_BY_QUERY[query], odd_dir))
