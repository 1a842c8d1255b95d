"""Tests for incrementally loaded tables and daily updates to stored demand."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from slotcast.models.zone_map import ZoneMap
from slotcast.operators.cleaning import clean_log
from slotcast.operators.features import to_feature_table, build_complete_features
from slotcast.operators.grid import deduplicate_demand
from slotcast.plans.demand_updates import DemandHistory, DemandSeries
from slotcast.plans.incremental import CleanTable, FeatureTable, split_into_loads
from slotcast.plans.preparation import read_demand
from slotcast.schemas import (
    DEMAND,
    DEMAND_LOADS,
    ISSUED_FORECASTS,
    PICKUP_REQUESTS,
    RAW_BOOKINGS,
)
from slotcast.settings import Period
from slotcast.sources.batch_tables import AppendTable
from slotcast.sources.small_tables import create_small_table
from tests.comparison import assert_same_table
from tests.rows import (
    HOME,
    MARKET,
    OFFICE,
    STATION,
    at,
    booking,
    numbered,
    demand_series,
    values,
)


@pytest.mark.parametrize("count", [1, 4])
def test_split_into_loads_covers_all_rows_in_order(spark, count):
    loads = split_into_loads(spark.range(100), "id", count)
    assert len(loads) == count
    assert [row_id for load_df in loads for (row_id,) in values(load_df)] == list(
        range(100)
    )


def test_late_bookings_insert_update_and_delete_clean_rows(spark, tmp_path):
    initial_rows = [
        booking(1, "08:00:00", "1"),
        booking(2, "08:00:00", "2"),
        booking(3, "08:30:00", "2", OFFICE),
        booking(4, "08:00:00", "3"),
        booking(5, "08:05:00", "3", OFFICE),
        booking(6, "12:00:00", "4"),
        booking(7, "08:00:00", "5"),
    ]
    late_rows = [
        booking(8, "07:55:00", "1", OFFICE),
        booking(9, "2021-06-01 09:00:00", "2", OFFICE),
        booking(10, "08:00:00", "3", (None, None)),
        booking(11, "06:00:00", "4", STATION),
    ]
    table = CleanTable(spark, str(tmp_path))
    table.apply(create_small_table(spark, initial_rows, RAW_BOOKINGS), 0)
    with patch.object(
        table.table, "replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        table.apply(create_small_table(spark, late_rows, RAW_BOOKINGS), 1)
    assert_same_table(
        table.read(), clean_log(create_small_table(spark, initial_rows, RAW_BOOKINGS))
    )

    for load_no in (1, 1, 2):
        CleanTable(spark, str(tmp_path)).apply(
            create_small_table(spark, late_rows, RAW_BOOKINGS), load_no
        )
    assert_same_table(
        table.read(),
        clean_log(create_small_table(spark, initial_rows + late_rows, RAW_BOOKINGS)),
    )
    assert values(table.table.read_batch(1), "number") == [(1,), (2,), (3,), (4,), (4,)]
    assert table.table.read_batch(2).isEmpty()


def test_loads_too_large_to_broadcast_are_merged_without_salting(
    spark, tmp_path, no_broadcasts
):
    initial_rows = [
        booking(1, "2021-02-01 08:00:00", "1"),
        booking(2, "2021-02-01 08:30:00", "1", OFFICE),
    ]
    late_rows = [
        booking(3, "2021-02-03 08:00:00", "1", OFFICE),
        booking(4, "2021-02-03 08:00:00", "1", OFFICE),
    ]
    table = CleanTable(spark, str(tmp_path))
    with patch(
        "slotcast.operators.lookup.salted_join",
        side_effect=AssertionError("salting triples the shuffles"),
    ):
        table.apply(create_small_table(spark, initial_rows, RAW_BOOKINGS), 0)
        table.apply(create_small_table(spark, late_rows, RAW_BOOKINGS), 1)
    assert values(table.read(), "ts") == [
        (at("2021-02-01 08:00"),),
        (at("2021-02-03 08:00"),),
    ]


def test_initial_load_skips_size_scans_of_intermediate_tables(spark, tmp_path):
    load_df = create_small_table(spark, [booking(1, "08:00:00", "1")], RAW_BOOKINGS)
    table = CleanTable(spark, str(tmp_path))
    df_cls = type(load_df)
    error = AssertionError("a table was scanned only to measure it")
    with patch.object(df_cls, "collect", side_effect=error), patch.object(
        df_cls, "isEmpty", side_effect=error
    ):
        table.apply(load_df, 0)
    assert values(table.read(), "number") == [(1,)]


def test_incremental_cleaning_matches_batch_on_empty_and_dirty_loads(spark, tmp_path):
    # The null and malformed values are synthetic.
    malformed_rows = [
        booking(1, None, "1"),
        booking(2, "08:00:00", None),
        booking(3, "soon", "guest"),
    ]
    duplicate_rows = [
        booking(4, "08:00:00", "1"),
        booking(5, "09:00:00", "01", OFFICE),
    ] * 2
    dirty_rows = [
        *malformed_rows,
        *duplicate_rows,
        booking(6, "08:00:00", "2", (None, None)),
    ]
    table = CleanTable(spark, str(tmp_path))
    for load_no, rows in enumerate([[], dirty_rows]):
        table.apply(create_small_table(spark, rows, RAW_BOOKINGS), load_no)
    assert values(table.read(), "number", "hour") == [(1, 8), (1, 9)]
    assert_same_table(
        table.read(), clean_log(create_small_table(spark, dirty_rows, RAW_BOOKINGS))
    )


def test_load_is_deduplicated_before_writing_history(spark, tmp_path):
    booking_df = create_small_table(
        spark, [booking(0, "08:00:00", "1")], RAW_BOOKINGS
    ).drop("row_seq")
    table = CleanTable(spark, str(tmp_path))
    table.apply(spark.range(100_000).toDF("row_seq").crossJoin(booking_df), 0)
    assert values(table.history.read(), "row_seq") == [(99_999,)]


def test_late_count_rewrites_only_its_row_and_the_next_three(spark, tmp_path):
    initial_rows = numbered(
        demand_series(1, "2021-03-01", [1, 2, 3, 4, None, 6, 7, 8, 9])
        + demand_series(2, "2021-03-01", range(5)),
        10,
    )
    late_rows = numbered(demand_series(1, "2021-03-01", [99, None, None, None, 5]), 100)
    lower_seq_rows = numbered(demand_series(2, "2021-03-01 02:00", [40]))
    table = FeatureTable(spark, str(tmp_path))
    for load_no, rows in enumerate(
        [initial_rows, late_rows, late_rows, lower_seq_rows]
    ):
        table.apply(create_small_table(spark, rows, DEMAND_LOADS), load_no)

    written = [
        [count for (count,) in values(table.table.read_batch(load), "request_count")]
        for load in (1, 2, 3)
    ]
    assert written == [[5, 6, 7, 8], [], [40]]
    demand_df = deduplicate_demand(
        create_small_table(
            spark, initial_rows + late_rows + lower_seq_rows, DEMAND_LOADS
        )
    )
    assert_same_table(
        table.read(), to_feature_table(build_complete_features(demand_df))
    )


def count_rows_read(table, load_df):
    """Apply the second load and return the total number of rows read from all backing tables."""
    counts, original_read = [], AppendTable.read

    def read_and_count(*args, **kwargs):
        df = original_read(*args, **kwargs)
        counts.append(df.count())
        return df

    with patch.object(AppendTable, "read", read_and_count):
        table.apply(load_df, 1)
    return sum(counts)


def test_rows_read_by_small_booking_load_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(days):
        timestamps = (
            at("2020-12-31 23:59") - timedelta(hours=3 * step)
            for step in range(8 * days)
        )
        history = [booking(100 + i, str(ts), "7") for i, ts in enumerate(timestamps)]
        history += [
            booking(1, "2020-12-27 03:30:00", "7", MARKET),
            booking(2, "2021-03-01 00:03:00", "7", OFFICE),
        ]
        # The first row lands in a two-month gap and turns the next day's first booking into a retry.
        # The second repeats an earlier pickup.
        late_rows = [
            booking(5_000, "2021-02-28 23:59:00", "7", STATION),
            booking(5_001, "12:00:00", "7", MARKET),
        ]
        table = CleanTable(spark, str(tmp_path / str(days)))
        table.apply(create_small_table(spark, history, RAW_BOOKINGS), 0)
        rows_read = count_rows_read(
            table, create_small_table(spark, late_rows, RAW_BOOKINGS)
        )
        assert_same_table(
            table.read(),
            clean_log(create_small_table(spark, history + late_rows, RAW_BOOKINGS)),
        )
        assert table.read().count() == 8 * days + 2
        return rows_read

    assert measure_rows_read(10) == measure_rows_read(100) < 50


def test_rows_read_by_small_demand_load_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(days):
        start = str(at("2021-01-01") - timedelta(days=days))
        sparse_rows = [
            row
            for day in (1, 5, 9, 20)
            for row in demand_series(1, f"2021-03-{day:02}", [day])
        ]
        history = numbered(demand_series(1, start, range(48 * days)) + sparse_rows)
        late_rows = numbered(demand_series(1, "2021-02-01", [7]), 10**6)
        table = FeatureTable(spark, str(tmp_path / str(days)))
        table.apply(create_small_table(spark, history, DEMAND_LOADS), 0)
        rows_read = count_rows_read(
            table, create_small_table(spark, late_rows, DEMAND_LOADS)
        )
        demand_df = deduplicate_demand(
            create_small_table(spark, history + late_rows, DEMAND_LOADS)
        )
        assert_same_table(
            table.read(), to_feature_table(build_complete_features(demand_df))
        )
        return rows_read

    assert measure_rows_read(10) == measure_rows_read(100) == 1 + 3 * 48 + 3


def test_daily_merge_is_idempotent(spark, tmp_path):
    history = DemandHistory(spark, str(tmp_path))
    day = Period.of_days(date(2021, 3, 26), date(2021, 3, 26))
    history.start_from(
        create_small_table(
            spark, demand_series(0, "2021-03-25 23:30", [9, 9, 0]), DEMAND
        )
    )
    rows = [
        (at("2021-03-26 00:10"), 1, *HOME),
        (at("2021-03-25 23:40"), 1, *HOME),
        (at("2021-03-26"), None, *HOME),
    ]
    requests_df = create_small_table(spark, rows, PICKUP_REQUESTS)
    zone_map = ZoneMap([(0, *MARKET)])

    result = history.merge(requests_df, zone_map, day)
    counts_and_actions = [row[2:] for row in values(result.table)]
    assert (
        counts_and_actions
        == [(9, "unchanged"), (1, "updated"), (0, "unchanged")] + [(0, "inserted")] * 46
    )
    assert_same_table(
        read_demand(spark, str(tmp_path)), result.table.drop("merge_action")
    )
    assert result.report == {
        "requests_in_period": 1,
        "requests_outside_period": 1,
        "unusable_rows": 1,
    }
    assert [
        row[2:] for row in values(history.merge(requests_df, zone_map, day).table)
    ] == [(count, "unchanged") for count, _ in counts_and_actions]


def test_predictions_fill_future_slots_until_replaced_by_actuals(spark, tmp_path):
    series = DemandSeries(spark, str(tmp_path))
    horizon = Period(at("2021-03-27"), 2)
    forecasts = [
        (0, at(ts), "full", at("2021-03-26 23:00"), 2.5)
        for ts in ("2021-03-26 23:30", "2021-03-27")
    ]
    forecasts_df = create_small_table(spark, forecasts, ISSUED_FORECASTS)

    series.record_actuals(
        create_small_table(spark, demand_series(0, "2021-03-26 23:30", [4]), DEMAND),
        horizon,
    )
    series.apply_predictions(forecasts_df, horizon)
    series.apply_predictions(forecasts_df, horizon)
    assert [row[2:] for row in values(series.table.read())] == [
        (4, "actual"),
        (2.5, "forecast"),
        (0, "pending"),
    ]
    assert series.table.read_batch(2).isEmpty()

    series.record_actuals(
        create_small_table(spark, demand_series(0, "2021-03-27", [3]), DEMAND),
        Period(at("2021-03-27 00:30"), 1),
    )
    series.apply_predictions(forecasts_df, horizon)
    assert [row[2:] for row in values(series.table.read())] == [
        (4, "actual"),
        (3, "actual"),
        (0, "pending"),
    ]
