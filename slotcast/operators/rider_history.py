"""Add rider history to each booking: the time since the previous booking and whether the pickup point repeats.

Both depend on a rider's full history, but the data is skewed: one account can hold a third of the log. Bookings
are therefore only partitioned by rider *and day*. Cross-day context comes from aggregations that combine map-side
before the shuffle, and is sorted in among each day's bookings as marker rows:

* a *day boundary* marker (``_HANDOVER``) sorts first and holds the time of the rider's last booking on an earlier day;
* a *single-use pickup* marker (``_LONE_PICKUP``) follows each booking whose pickup point the rider uses only once.

A single window then derives both values from adjacent rows with ``lag`` and ``lead``, so no join is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, lead, lit

from slotcast.functions.timeslots import epoch_seconds
from slotcast.settings import DAY_SECONDS

_HANDOVER, _BOOKING, _LONE_PICKUP = range(3)


def with_gaps(bookings: DataFrame) -> DataFrame:
    """Add the time since the rider's previous booking, ordering bookings by ``ts`` and then ``row_seq``.

    The new columns are ``booking_timestamp`` and ``previous_timestamp`` in epoch seconds, ``booking_day``,
    ``gap_seconds``, and the gap in whole hours and minutes. A rider's first booking is measured from the Unix epoch.
    """
    timestamped = _with_booking_timestamp(bookings)
    return _apply_markers(timestamped, _build_day_boundary_markers(timestamped)).drop(
        "repeated_pickup"
    )


def with_rider_history(bookings: DataFrame) -> DataFrame:
    """Add the ``with_gaps`` columns and ``repeated_pickup``: whether the rider uses this exact pickup more than once."""
    timestamped = _with_booking_timestamp(bookings)
    return _apply_markers(
        timestamped,
        _build_day_boundary_markers(timestamped).unionByName(
            _lone_pickups(timestamped), allowMissingColumns=True
        ),
    )


def _with_booking_timestamp(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("booking_timestamp", epoch_seconds("ts")).transform(
        _with_booking_day
    )


def _with_booking_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("booking_day", floor(col("booking_timestamp") / DAY_SECONDS))


def _build_day_boundary_markers(bookings: DataFrame) -> DataFrame:
    rider_window = Window.partitionBy("number").orderBy("booking_day")
    return (
        bookings.groupBy("number", "booking_day")
        .agg(
            lag(F.max("booking_timestamp"))
            .over(rider_window)
            .alias("booking_timestamp")
        )
        .filter("booking_timestamp IS NOT NULL")
        .withColumn("kind", lit(_HANDOVER))
    )


def _lone_pickups(bookings: DataFrame) -> DataFrame:
    return (
        bookings.groupBy("number", "pick_lat", "pick_lng")
        .agg(
            count("*").alias("uses"),
            *(F.min(name).alias(name) for name in ("booking_timestamp", "row_seq"))
        )
        .filter("uses = 1")
        .select(
            "number", "booking_timestamp", "row_seq", lit(_LONE_PICKUP).alias("kind")
        )
        .transform(_with_booking_day)
    )


def _apply_markers(bookings: DataFrame, markers: DataFrame) -> DataFrame:
    """Derive the gap columns and ``repeated_pickup`` from bookings interleaved with marker rows.

    A single-use pickup marker copies its booking's timestamp, so ``lag`` always returns the previous booking's time.
    """
    rider_day_window = Window.partitionBy("number", "booking_day").orderBy(
        "booking_timestamp", "row_seq", "kind"
    )
    gap = col("booking_timestamp") - col("previous_timestamp")
    return (
        bookings.withColumn("kind", lit(_BOOKING))
        .unionByName(markers, allowMissingColumns=True)
        .withColumns(
            {
                "previous_timestamp": lag("booking_timestamp", 1, 0).over(
                    rider_day_window
                ),
                "repeated_pickup": lead("kind", 1, _BOOKING).over(rider_day_window)
                != _LONE_PICKUP,
            }
        )
        .filter(col("kind") == _BOOKING)
        .drop("kind")
        .withColumns(
            {
                "gap_seconds": gap,
                "booking_time_diff_hr": floor(gap / 3600),
                "booking_time_diff_min": floor(gap / 60),
            }
        )
    )
