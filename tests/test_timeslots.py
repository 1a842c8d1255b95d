"""Slots, periods and calendar fields."""

from datetime import UTC, date, datetime

import pytest

from slotcast.functions.timeslots import (
    calendar_fields,
    epoch_seconds,
    floor_to_slot,
    in_period,
    split_name,
)
from slotcast.schemas import TIME, schema_of
from slotcast.settings import Period
from slotcast.sources.small_tables import create_small_table
from tests.rows import at


def evaluate(spark, column, *timestamps):
    df = create_small_table(spark, [[at(ts)] for ts in timestamps], schema_of(ts=TIME))
    return df.select(column).toArrow()[0].to_pylist()


def test_timestamps_are_floored_to_slot_start(spark):
    timestamps = ["2021-03-26 10:29:59", "2021-03-26 10:30", "2021-03-26 23:59:59"]
    timestamps += ["1969-12-31 23:59:59.5", "2020-09-27 03:10"]
    slots = [
        "2021-03-26 10:00",
        "2021-03-26 10:30",
        "2021-03-26 23:30",
        "1969-12-31 23:30",
        "2020-09-27 03:00",
    ]
    assert evaluate(spark, floor_to_slot("ts"), *timestamps) == list(map(at, slots))


def test_epoch_seconds_treats_naive_timestamps_as_utc(spark):
    assert evaluate(spark, epoch_seconds("ts"), "2021-03-26 08:00") == [1616745600]


def test_weeks_begin_on_monday(spark):
    assert evaluate(
        spark, calendar_fields(["dayofweek"])["dayofweek"], "2021-03-27", "2021-03-29"
    ) == [5, 0]


def test_train_split_ends_after_day_23(spark):
    assert evaluate(
        spark, split_name(), "2021-03-23 23:30", "2021-03-24", "2021-04-01"
    ) == ["train", "test", "train"]


def test_period_includes_start_and_excludes_end(spark):
    day = Period.of_days(date(2021, 3, 26), date(2021, 3, 26))
    timestamps = [
        "2021-03-25 23:59:59",
        "2021-03-26",
        "2021-03-26 23:59:59",
        "2021-03-27",
    ]
    assert evaluate(spark, in_period(day), *timestamps) == [False, True, True, False]


def test_following_and_preceding_periods_are_contiguous():
    year = Period.of_days(date(2020, 3, 26), date(2021, 3, 26))
    assert year.slots == 17_568
    assert year.following(3) == Period(at("2021-03-27"), 3)
    assert (
        year.following(3).preceding(year.slots)
        == year
        == Period.of_slots(year.first_slot, year.last_slot)
    )


@pytest.mark.parametrize(
    ("start", "slots"),
    [
        (at("2021-03-26 10:15"), 1),
        (at("2021-03-26"), 0),
        (datetime(2021, 3, 26, tzinfo=UTC), 1),
    ],
)
def test_rejects_invalid_periods(start, slots):
    with pytest.raises(ValueError, match="a period"):
        Period(start, slots)
