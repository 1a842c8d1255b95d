"""Queries that clean and audit the raw booking log."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import cleaning, log_audits
from slotcast.operators.dedup import find_duplicates
from slotcast.operators.ordering import get_top_rows
from slotcast.operators.rider_history import with_gaps
from slotcast.operators.time_frames import drop_repeat_bookings
from slotcast.plans import cleaning as jobs
from slotcast.plans.incremental import CleanTable, split_into_loads
from slotcast.queries.standard import Tables
from slotcast.settings import CITY, COUNTRY, STATE
from slotcast.sources.storage import create_scratch_dir


def basic_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated, typed bookings with calendar fields, as saved for downstream steps."""
    return jobs.basic_cleanup(
        spark, _log_path(spark, data_dir), create_scratch_dir(spark, "typed-bookings")
    ).table


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted ride requests, read back from the clean table's gzip CSV files."""
    return jobs.clean_bookings(
        spark, _log_path(spark, data_dir), create_scratch_dir(spark, "clean-bookings")
    ).table


def resume_cleaning(
    spark: SparkSession, data_dir: str, interrupt_stage: str = "trips"
) -> DataFrame:
    """Simulate failure recovery: interrupt staged cleaning at one stage, rerun it and report which stages were reused."""

    def interrupt(stage: str) -> None:
        if stage == interrupt_stage:
            raise InterruptedError(stage)

    log_path = _log_path(spark, data_dir)
    work_path = create_scratch_dir(spark, "cleaning-stages")
    with suppress(InterruptedError):
        jobs.clean_in_stages(spark, log_path, work_path, check=interrupt)
    return jobs.clean_in_stages(spark, log_path, work_path).table


def incremental_cleaning(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Build the clean table incrementally from successive loads of the log."""
    table = CleanTable(spark, create_scratch_dir(spark, "clean-table"))
    for load_no, load in enumerate(
        split_into_loads(_read_raw_bookings(spark, data_dir), "row_seq", loads)
    ):
        table.apply(load, load_no)
    return table.read()


def clean_by_time_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeat bookings using time windows anchored at a first booking rather than gaps between bookings."""
    return drop_repeat_bookings(_read_typed_bookings(spark, data_dir))


def rejected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected log row with its rejection reason, as stored in the quarantine table."""
    rejected = jobs.quarantine_rejected(
        spark, _log_path(spark, data_dir), create_scratch_dir(spark, "rejected")
    ).table
    return rejected.select("row_seq", "ts", "number", "reason")


def sorted_booking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bookings sorted by rider and time, read back from their gzip CSV export."""
    return jobs.export_sorted(
        spark, _log_path(spark, data_dir), create_scratch_dir(spark, "export")
    )


def preview_bookings(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the first ``count`` typed bookings, ordered by rider and time."""
    return get_top_rows(_read_typed_bookings(spark, data_dir), jobs.RIDER_ORDER, count)


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows with duplicate raw timestamp and rider strings, flagging the row that deduplication keeps."""
    return find_duplicates(
        _read_raw_bookings(spark, data_dir).select("row_seq", "ts", "number"),
        ["ts", "number"],
    )


def booking_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated and missing values per column of the deduplicated log, before and after parsing."""
    return log_audits.profile_log(_read_raw_bookings(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and remaining at each cleaning step."""
    return log_audits.cleaning_funnel(_read_raw_bookings(spark, data_dir))


def booking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed booking with the time since the rider's previous booking."""
    gap_cols = (
        "booking_timestamp",
        "previous_timestamp",
        "booking_time_diff_hr",
        "booking_time_diff_min",
    )
    return with_gaps(_read_typed_bookings(spark, data_dir)).select(
        "row_seq", "number", "ts", *gap_cols
    )


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of gaps between a rider's bookings, for tuning the rebooking and retry rules."""
    return log_audits.gap_histogram(_read_typed_bookings(spark, data_dir))


def short_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of trip distances up to 500 m, for tuning the short-trip rule."""
    return log_audits.short_distance_histogram(
        _read_validated_bookings(spark, data_dir)
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geodesic and haversine trip distances for every log row."""
    distances = log_audits.trip_distances(_read_raw_bookings(spark, data_dir))
    return distances.select(
        "row_seq", "geodesic_distance", "haversine_miles", "near_antipodal"
    )


def rides_outside_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bookings that start or end outside the city, state or country bounding box."""
    outside = log_audits.find_rides_outside_boxes(
        _read_typed_bookings(spark, data_dir),
        {"city": CITY, "state": STATE, "country": COUNTRY},
    )
    return outside.select(
        "row_seq", "box_name", "ts", "number", "pickup_outside", "drop_outside"
    )


def geofence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides and riders outside the home city and state, before suspect long rides are dropped."""
    rides = _read_validated_bookings(spark, data_dir).filter(
        "reason IS NULL OR reason = 'suspect_long'"
    )
    return log_audits.geofence_audit(rides, {"city": CITY, "state": STATE})


def rider_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected attempts per rider and rule, to detect fraud, bots and faulty apps."""
    return log_audits.rider_rule_report(_read_validated_bookings(spark, data_dir))


def demand_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged attempts with accepted requests per zone and hour, to show where and when riders must rebook."""
    return log_audits.demand_inflation(
        _read_validated_bookings(spark, data_dir), Tables(spark, data_dir).zone_map()
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the demand retained under alternative rebooking, retry and short-trip thresholds."""
    return log_audits.threshold_sensitivity(_read_typed_bookings(spark, data_dir))


def approx_heavy_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: riders that each account for at least 0.1% of the raw log."""
    return log_audits.heavy_riders(_read_raw_bookings(spark, data_dir))


def _log_path(spark: SparkSession, data_dir: str) -> str:
    return Tables(spark, data_dir).path("raw_bookings")


def _read_raw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("raw_bookings")


def _read_typed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_typed_bookings(_read_raw_bookings(spark, data_dir))


def _read_validated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_bookings(_read_typed_bookings(spark, data_dir))
