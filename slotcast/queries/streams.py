"""Queries that backfill the streaming jobs by replaying stored tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.timeslots import epoch_seconds
from slotcast.queries.standard import LAST_DAY, Tables
from slotcast.settings import SLOT, Period
from slotcast.sources.storage import create_scratch_dir
from slotcast.streaming.bookings import BookingBursts, BookingDeduplicator
from slotcast.streaming.demand import ClosedSlots, LiveDemand
from slotcast.streaming.forecasts import ForecastErrors, RollingForecast
from slotcast.streaming.replay import Feed, replay

# A forecast is issued at the end of each slot of the last day.
ISSUE_TIMES = Period(LAST_DAY.start + SLOT, LAST_DAY.slots)


def stream_dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parseable bookings, keeping the latest record and the number of copies received."""
    return replay(
        BookingDeduplicator(spark, create_scratch_dir(spark, "latest-copies")),
        _log_feed(Tables(spark, data_dir)),
    )


def stream_booking_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each rider's booking attempts with an eight-minute gap, so that retries count as one request."""
    return replay(
        BookingBursts(spark, create_scratch_dir(spark, "bursts")),
        _log_feed(Tables(spark, data_dir)),
    )


def stream_demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live requests per zone and slot, including late arrivals."""
    tables = Tables(spark, data_dir)
    return replay(
        LiveDemand(spark, create_scratch_dir(spark, "live-demand"), tables.zone_map()),
        _live_feed(tables),
    )


def stream_closed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each slot's request count ten minutes after the slot ends, and count late arrivals separately."""
    tables = Tables(spark, data_dir)
    return replay(
        ClosedSlots(
            spark, create_scratch_dir(spark, "closed-slots"), tables.zone_map()
        ),
        _live_feed(tables),
    )


def stream_rolling_forecast(
    spark: SparkSession, data_dir: str, schedule: Period = ISSUE_TIMES
) -> DataFrame:
    """Issue a three-step forecast per zone every half hour, using the requests received before the issue time."""
    tables = Tables(spark, data_dir)
    work_dir = create_scratch_dir(spark, "rolling-forecast")
    return replay(
        RollingForecast(
            spark, work_dir, tables.zone_map(), tables.model("full"), schedule
        ),
        _live_feed(tables),
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of each published forecast once its actual count has arrived."""
    tables = Tables(spark, data_dir)
    forecast_feed = Feed(tables.read("issued_forecasts"), epoch_seconds("issued_at"))
    actuals_feed = Feed(tables.read("zone_demand"), "row_seq")
    return replay(
        ForecastErrors(spark, create_scratch_dir(spark, "forecast-errors")),
        forecast_feed,
        actuals_feed,
    )


def _log_feed(tables: Tables) -> Feed:
    return Feed(tables.read("raw_bookings"), "row_seq")


def _live_feed(tables: Tables) -> Feed:
    return Feed(tables.read("recent_requests"), epoch_seconds("received_at"))
