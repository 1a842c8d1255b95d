"""Report queries on small inputs with hand-computed expected results. The malformed rows are synthetic."""

from datetime import date
from math import nan, sqrt

import pytest

from slotcast.queries import bookings, demand, forecasts, zones
from slotcast.queries.standard import TABLE_SCHEMAS
from tests.rows import (
    HOME,
    MARKET,
    OFFICE,
    STATION,
    at,
    booking,
    numbered,
    demand_series,
    write_parquet,
    values,
)

MIDNIGHT = 1_616_716_800
CITY_EDGE = (12.8340125, 77.6)
FAR_NORTH = (28.6, 77.2)
ABROAD = (51.5, 0.0)

LOG = [
    booking(0, "08:00:00", "1", (None, None)),
    booking(1, "08:00:00", "1"),
    booking(2, "08:07:59", "1", OFFICE),
    booking(4, "10:15:58", "1"),
    booking(5, "12:15:58", "1"),
    booking(6, "2021-03-25 23:59:30", "2", HOME, HOME),
    booking(7, "02:00:00", "2", MARKET, (13.0109, 77.55)),
    booking(8, "09:00:00", "3", CITY_EDGE, HOME),
    booking(9, "15:00:00", "3", HOME, FAR_NORTH),
    booking(10, "20:00:00", "3", ABROAD, HOME),
    booking(11, "noon", "", (nan, None)),
    booking(12, None, "12.5", (95.0, 77.0)),
    booking(13, "08:15:59", "01", STATION),
]

# Zone 0 has five train slots and three test slots with a gap. Its first slot has a later duplicate.
HISTORY = demand_series(
    0, "2021-03-23 21:30", [1, 2, 3, 4, 6, 9, None, 5, 6]
) + demand_series(1, "2021-03-26 22:00", [2] * 4)
HISTORY += demand_series(0, "2021-03-23 21:30", [99])

# The calendar model always predicts 5. The lag model predicts 5 when lag_1 < 4, otherwise 3.
MODELS = [("calendar", 0, 1, "leaf", 5.0)]
MODELS += [
    ("full", 0, 1, "lag_1", 4.0),
    ("full", 0, 2, "leaf", 5.0),
    ("full", 0, 3, "leaf", 3.0),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the tables above, with optional per-table overrides."""

    def run_query(query, columns="", **overrides):
        tables = {
            "raw_bookings": LOG,
            "zone_demand": numbered(HISTORY),
            "model_nodes": MODELS,
        } | overrides
        for name, rows in tables.items():
            write_parquet(rows, TABLE_SCHEMAS[name], tmp_path / f"{name}.parquet")
        return values(query(spark, str(tmp_path)), *columns.split())

    return run_query


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def ride(rider, pickup, drop=(0.0, 0.0)):
    return at("2021-03-26"), rider, *pickup, *drop


def test_gaps_are_floored_and_use_event_time_order(answer):
    gaps = answer(
        bookings.booking_gaps,
        "row_seq previous_timestamp booking_time_diff_hr booking_time_diff_min",
    )
    assert [row[0] for row in gaps] == [1, 2, 4, 5, 6, 7, 8, 9, 10, 13]
    assert [row for row in gaps if row[0] in (1, 2, 4, 5, 7, 13)] == [
        (1, 0, 449_096, 26_945_760),
        (2, MIDNIGHT + 28_800, 0, 7),
        (4, MIDNIGHT + 29_759, 1, 119),
        (5, MIDNIGHT + 36_958, 2, 120),
        (7, MIDNIGHT - 30, 2, 120),
        (13, MIDNIGHT + 29_279, 0, 8),
    ]


def test_gap_histogram_includes_first_bookings(answer):
    hours = [
        (0, 2),
        (1, 1),
        (2, 2),
        (5, 1),
        (6, 1),
        (449_087, 1),
        (449_096, 1),
        (449_097, 1),
    ]
    minutes = [(7, 1), (8, 1), (119, 1), (120, 2), (300, 1), (360, 1)]
    minutes += [(26_945_279, 1), (26_945_760, 1), (26_945_820, 1)]
    assert answer(bookings.gap_histogram) == [("hour", *row) for row in hours] + [
        ("minute", *row) for row in minutes
    ]


def test_profile_distinguishes_missing_from_malformed_values(answer):
    assert answer(bookings.booking_log_profile) == [
        ("all", None, 68, 4, 6),
        ("drop_lat", "double", 12, 0, 0),
        ("drop_lng", "double", 12, 0, 0),
        ("number", "bigint", 11, 1, 2),
        ("pick_lat", "double", 11, 1, 1),
        ("pick_lng", "double", 11, 1, 1),
        ("ts", "timestamp_ntz", 11, 1, 2),
    ]


def test_short_trips_are_counted_up_to_half_a_kilometre(answer):
    # A thousandth of a degree of latitude is 110.6 m here, so these trips are 504 m and 506 m long.
    boundary_trips = [
        booking(n, "08:00:00", str(n), MARKET, (lat, 77.55))
        for n, lat in enumerate((13.014556, 13.014574), 20)
    ]
    assert answer(
        bookings.short_distance_histogram, raw_bookings=LOG + boundary_trips
    ) == [(0, 1), (100, 1), (500, 1)]


def test_geofence_audit_counts_boundary_and_suspect_rides(answer):
    assert answer(bookings.geofence_audit) == [
        ("city", "drop", 1, 1),
        ("city", "either", 2, 1),
        ("city", "pickup", 1, 1),
        ("state", "drop", 1, 1),
        ("state", "either", 1, 1),
        ("state", "pickup", 0, 0),
    ]


def test_ride_is_listed_once_per_violated_bounding_box(answer):
    assert answer(
        bookings.rides_outside_region, "row_seq box_name pickup_outside drop_outside"
    ) == [
        (8, "city", True, False),
        (9, "city", False, True),
        (9, "state", False, True),
        (10, "city", True, False),
        (10, "country", True, False),
        (10, "state", True, False),
    ]


def test_attempts_are_attributed_to_first_matching_rule(answer):
    assert answer(bookings.rider_rule_report) == [
        (1, 5, 1, 1, 0, 0, 0, 3, 1),
        (2, 2, 0, 0, 1, 0, 0, 1, 2),
        (3, 3, 0, 0, 0, 1, 1, 1, 1),
    ]


def test_each_threshold_affects_one_row(answer):
    assert answer(bookings.threshold_sensitivity) == [
        (60, 4, 50, 7, 3),
        (60, 4, 500, 6, 2),
        (60, 8, 50, 6, 3),
        (60, 8, 500, 5, 2),
        (120, 4, 50, 6, 3),
        (120, 4, 500, 5, 2),
        (120, 8, 50, 5, 3),
        (120, 8, 500, 4, 2),
    ]


def test_zone_refinement_reassigns_initially_tied_pickup(answer):
    centres = [(0, 0.0, 0.0), (1, 10.0, 0.0), (2, 80.0, 0.0)]
    rides = numbered(ride(1, (lat, 0.0)) for lat in (-4.0, -4.0, 5.0, 7.0))
    refined = answer(zones.refine_zones, zone_centres=centres, ride_requests=rides)
    assert refined == [(0, -4, 0, 2, 0), (1, 6, 0, 2, 1), (2, 80, 0, 0, 0)]


def test_service_areas_can_overlap_and_exclude_boundaries(answer):
    areas = [
        (1, "wide", 0.0, 4.0, 0.0, 4.0),
        (2, None, 1.0, 2.0, 1.0, 2.0),
        (3, "empty", 2.0, 1.0, 0.0, 4.0),
    ]
    rides = numbered(
        [ride(1, (1.5, 1.5), (3.0, 3.0))] * 2
        + [ride(2, (1.0, 1.5), (1.5, 1.5)), ride(3, (4.0, 1.0))]
    )
    counts = answer(zones.service_area_counts, service_areas=areas, ride_requests=rides)
    assert counts == [
        (1, "wide", 3, 3, 3, 2),
        (2, None, 2, 1, 0, 1),
        (3, "empty", 0, 0, 0, 0),
    ]


def test_leading_missing_slots_do_not_count_as_gaps(answer):
    assert answer(demand.grid_completeness) == [
        (0, 149, 8, 141, 1, 1, False),
        (1, 149, 4, 145, 0, 0, False),
    ]


def test_six_slot_rolling_mean_spans_gaps_and_train_test_boundary(answer):
    assert answer(demand.training_sets) == approx_rows(
        (at("2021-03-24 01:00"), 0, 0, 1, 3, 1, 2, 9, 6, 4, 25 / 6, 5, "test"),
        (at("2021-03-24 01:30"), 0, 30, 1, 3, 1, 2, 5, 9, 6, 29 / 6, 6, "test"),
    )


def test_growth_requires_requests_in_previous_month(answer):
    rows = demand_series(0, "2020-12-31 23:30", [2, 3, 9]) + demand_series(
        0, "2021-03-01", [0]
    )
    rows += demand_series(1, "2020-12-31 23:30", [0, 4])
    assert answer(demand.monthly_demand_trend, zone_demand=numbered(rows)) == [
        (0, date(2020, 12, 1), 1, 2, 1, None),
        (0, date(2021, 1, 1), 2, 12, 0.75, 3),
        (0, date(2021, 3, 1), 1, 0, None, None),
        (1, date(2020, 12, 1), 1, 0, 0, None),
        (1, date(2021, 1, 1), 1, 4, 0.25, None),
    ]


def test_zones_are_correlated_over_their_common_slots(answer):
    counts = [[1, 2, 3, 50], [1, 3, 2], [7, 7, 7, None, 8], [1, 2]]
    rows = numbered(
        row
        for zone, zone_counts in enumerate(counts)
        for row in demand_series(zone, "2021-03-01", zone_counts)
    )
    centres = [(zone, 0.0, float(zone)) for zone in range(3)]
    miles_per_degree = 69.170897
    assert answer(
        demand.zone_demand_correlation, zone_demand=rows, zone_centres=centres
    ) == approx_rows(
        (0, 1, 3, 0.5, miles_per_degree),
        (0, 2, 3, None, 2 * miles_per_degree),
        (1, 2, 3, None, miles_per_degree),
    )


def test_r2_uses_split_mean_and_can_be_negative(answer):
    assert answer(forecasts.saved_model_metrics) == approx_rows(
        ("calendar", "test", 4, sqrt(26 / 4), 2.0, 1 - 26 / 25),
        ("calendar", "train", 2, 1.0, 1.0, 0.0),
        ("full", "test", 4, sqrt(58 / 4), 3.5, 1 - 58 / 25),
        ("full", "train", 2, sqrt(10 / 2), 2.0, 1 - 10 / 2),
    )


def test_backtest_forecasts_recursively_and_skips_gaps(answer):
    assert answer(forecasts.forecast_backtest) == approx_rows(
        (0, 1, 3, sqrt(49 / 3), 11 / 3),
        (0, 2, 1, 1.0, 1.0),
        (0, 3, 1, 2.0, 2.0),
        (1, 1, 1, 3.0, 3.0),
    )


def test_prediction_intervals_are_inclusive_and_require_training_rows(answer):
    assert answer(forecasts.forecast_intervals) == [
        (0, at("2021-03-24 00:00"), 9, 3, 2, 6, False),
        (0, at("2021-03-24 01:00"), 5, 3, 2, 6, True),
        (0, at("2021-03-24 01:30"), 6, 3, 2, 6, True),
        (1, at("2021-03-26 23:30"), 2, 5, None, None, None),
    ]


def test_baselines_lag_by_time_not_row_offset(answer):
    rows = (
        demand_series(0, "2021-03-17", [10, 10])
        + demand_series(0, "2021-03-23 01:00", [1])
        + HISTORY[:8]
    )
    assert answer(forecasts.baseline_errors, zone_demand=numbered(rows)) == approx_rows(
        (0, "previous_day", 1, 4.0, 4.0),
        (0, "previous_slot", 2, sqrt(5), 2.0),
        (0, "previous_week", 1, 1.0, 1.0),
    )


def test_zones_missing_last_three_slots_fall_back_to_calendar_model(answer):
    actual = answer(forecasts.forecast_with_fallback, zone_centres=[(2, *HOME)])
    calendar_forecasts = [("calendar", 5)] * 3
    assert [row[2:] for row in actual] == [
        *calendar_forecasts,
        ("full", 5),
        ("full", 3),
        ("full", 5),
        *calendar_forecasts,
    ]


def test_scores_latest_forecast_issued_by_slot_start(answer):
    issued = [
        (0, at(f"2021-03-24 {slot}"), "full", at(f"2021-03-{issued_at}"), count)
        for slot, issued_at, count in [
            ("00:00", "23 23:00", 50.0),
            ("00:00", "24 00:00", 5.0),
            ("00:00", "24 00:00", 6.0),
            ("00:00", "24 00:01", 9.0),
            ("00:30", "24 00:00", 1.0),
            ("01:00", "24 00:00", 9.0),
            ("01:00", "24 00:30", nan),
        ]
    ]
    scored = answer(forecasts.issued_forecast_accuracy, issued_forecasts=issued)
    assert scored == approx_rows(
        ("full", 0, date(2021, 3, 24), 2, 7.5, 7.0, sqrt(12.5), 3.5)
    )
