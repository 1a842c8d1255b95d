"""Half-hour slots and calendar fields for wall-clock timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    extract,
    floor,
    hour,
    lit,
    minute,
    month,
    quarter,
    second,
    unix_timestamp,
    weekday,
    when,
    year,
)

from slotcast.functions.evaluation import as_column
from slotcast.settings import (
    DAY_SECONDS,
    EPOCH,
    LAST_TRAIN_DAY,
    SLOT,
    SLOT_SECONDS,
    Period,
)

TRAIN, TEST = "train", "test"

_CALENDAR_FIELDS = {
    "mins": minute,
    "hour": hour,
    "day": dayofmonth,
    "month": month,
    "quarter": quarter,
    "year": year,
    "dayofweek": weekday,
}


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Return seconds since the Unix epoch, rounded down, treating the wall-clock timestamp as UTC."""
    was_rounded_up = (as_column(ts) < timestamp_ntz_lit(EPOCH)) & (
        extract(lit("SECOND"), ts) > second(ts)
    )
    return unix_timestamp(ts) - was_rounded_up.cast("int")


def day_number(ts: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor(epoch_seconds(ts) / DAY_SECONDS)


def slot_number(ts: Column | str) -> Column:
    """Return the number of whole slots since the Unix epoch."""
    return floor(epoch_seconds(ts) / SLOT_SECONDS)


def add_slots(ts: Column | str, num_slots: Column | int) -> Column:
    """Add ``num_slots`` slots to a timestamp."""
    return as_column(ts) + expr(f"INTERVAL {SLOT_SECONDS} SECONDS") * num_slots


def slot_start(slot_index: Column | str) -> Column:
    """Return the start timestamp of the given slot."""
    return add_slots(timestamp_ntz_lit(EPOCH), as_column(slot_index))


def floor_to_slot(ts: Column | str) -> Column:
    """Round a timestamp down to :00 or :30."""
    return slot_start(slot_number(ts))


def in_period(period: Period, ts: Column | str = "ts") -> Column:
    """Check whether a timestamp falls within the period (end exclusive)."""
    ts = as_column(ts)
    return (ts >= timestamp_ntz_lit(period.start)) & (
        ts < timestamp_ntz_lit(period.start + period.slots * SLOT)
    )


def calendar_fields(names: Iterable[str], ts: Column | str = "ts") -> dict[str, Column]:
    """Extract the named calendar fields from a timestamp, for ``withColumns``. ``dayofweek`` is 0 on Monday."""
    return {name: _CALENDAR_FIELDS[name](ts) for name in names}


def is_train_day(
    ts: Column | str = "ts", last_train_day: int = LAST_TRAIN_DAY
) -> Column:
    """Check whether a timestamp's day of the month is in the training split."""
    return dayofmonth(ts) <= last_train_day


def split_name(ts: Column | str = "ts") -> Column:
    """Return ``train`` or ``test`` based on the day of the month."""
    return when(is_train_day(ts), TRAIN).otherwise(TEST)
