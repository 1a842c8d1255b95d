"""Tests for seasonal decomposition, surge detection and drift on short series with hand-computed results."""

from datetime import date

import pytest

from slotcast.operators.demand_patterns import decompose, detect_surges, weekly_drift
from slotcast.schemas import DEMAND
from slotcast.sources.small_tables import create_small_table
from tests.rows import at, demand_series, values


def test_centred_weekly_trend_window_includes_start_and_excludes_end(spark):
    rows = demand_series(0, "2021-03-01 00:00", [2]) + demand_series(
        0, "2021-03-04 11:30", [4, 12, 20]
    )
    assert values(
        decompose(create_small_table(spark, rows, DEMAND)), "request_count", "trend"
    ) == [
        (2, (2 + 4) / 2),
        (4, (2 + 4 + 12 + 20) / 4),
        (12, (2 + 4 + 12 + 20) / 4),
        (20, (4 + 12 + 20) / 3),
    ]


def test_seasonal_components_are_mean_residuals_of_preceding_components(spark):
    counts = {"2021-03-01": 10, "2021-03-02": 2, "2021-03-08": 8, "2021-03-09": 4}
    rows = [
        row
        for day, count in counts.items()
        for row in demand_series(0, day, [count, 0])
    ]
    rows += demand_series(1, "2021-03-01", [7, None, 7])
    components_df = decompose(create_small_table(spark, rows, DEMAND))
    assert [row[2:] for row in values(components_df.filter("request_count > 0"))] == [
        (10, 3, 3, 3, 1),
        (2, 3, 3, -3, -1),
        (8, 3, 3, 3, -1),
        (4, 3, 3, -3, 1),
        (7, 7, 0, 0, 0),
        (7, 7, 0, 0, 0),
    ]


def test_surge_spans_midnight_and_ends_at_gap_or_below_either_threshold(spark):
    rows = demand_series(0, "2021-03-01 23:30", [0, 6, 1, 1, 6, 0, 0])
    rows += demand_series(0, "2021-03-08 23:30", [5, 12, None, 6, 11, 4, 9, 99])
    assert values(detect_surges(create_small_table(spark, rows, DEMAND))) == [
        (0, at("2021-03-08 23:30"), at("2021-03-09 00:00"), 2, 17, 6.0, 12),
        (0, at("2021-03-09 01:00"), at("2021-03-09 01:00"), 1, 6, 1.0, 6),
        (0, at("2021-03-09 02:30"), at("2021-03-09 02:30"), 1, 9, 0.0, 9),
    ]


def test_baseline_demand_is_mean_of_available_counts_in_previous_four_weeks(spark):
    counts = {
        "2021-02-01": 900,
        "2021-02-08": 4,
        "2021-02-22": 0,
        "2021-03-01": 3,
        "2021-03-08": 8,
    }
    rows = [(0, at(day), count) for day, count in counts.items()] + [
        (1, at("2021-03-08"), 50)
    ]
    assert values(
        detect_surges(create_small_table(spark, rows, DEMAND)),
        "first_ts",
        "usual_requests",
    ) == [(at("2021-03-08"), 7 / 3)]


def test_drift_is_ks_statistic_between_week_and_all_prior_weeks(spark):
    rows = demand_series(
        0, "2021-02-28 22:00", [0, 1, 1, 4, 4, 1, 0, 1]
    ) + demand_series(0, "2021-03-17", [4, 9])
    rows += demand_series(0, "2021-03-22", [20]) + demand_series(1, "2021-03-23", [5])
    assert values(weekly_drift(create_small_table(spark, rows, DEMAND))) == [
        (0, date(2021, 2, 22), 4, 1.5, 0, None, None),
        (0, date(2021, 3, 1), 4, 1.5, 4, 1.5, 0.0),
        (0, date(2021, 3, 15), 2, 6.5, 8, 1.5, pytest.approx(6 / 8)),
        (0, date(2021, 3, 22), 1, 20.0, 10, 2.5, 1.0),
        (1, date(2021, 3, 22), 1, 5.0, 0, None, None),
    ]
