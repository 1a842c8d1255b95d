"""Clean the raw booking log into valid ride requests.

Cleaning has two stages. The first deduplicates bookings, keeping the last record, and rejects malformed rows. The
second applies the business rules to the rest. Both stages label each row with a rejection ``reason``, or null if
it is valid, so the clean table, the quarantine and all counts share one definition.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from slotcast.functions.geodesy import geodesic_km, is_outside, is_valid_point
from slotcast.functions.parsing import parse_booking_time, parse_rider_id
from slotcast.functions.timeslots import calendar_fields
from slotcast.operators.dedup import keep_last
from slotcast.operators.fence import fence
from slotcast.operators.rider_history import with_rider_history
from slotcast.schemas import (
    BOOKING_CALENDAR,
    CLEAN_BOOKINGS,
    COORDINATES,
    DROP,
    PICKUP,
    TYPED_BOOKINGS,
)
from slotcast.settings import DEFAULT_RULES, BoundingBox, CleaningRules

DUPLICATE = "duplicate"
INVALID_REASONS = ("bad_number", "bad_time", "bad_point")
REPEAT_RULES = ("rebooking", "retry")
TRIP_RULES = ("short_trip", "outside_country", "suspect_long")

# All rejection reasons in priority order. A row is labelled with the first that applies.
REJECTION_REASONS = (DUPLICATE, *INVALID_REASONS, *REPEAT_RULES, *TRIP_RULES)

# Two parsed rows match on these columns if and only if their raw ``ts`` and ``number`` strings were equal.
DEDUP_KEY = ("ts", "number", "ts_spelling", "number_spelling")


def parse_log(raw_df: DataFrame) -> DataFrame:
    """Parse ``ts`` and ``number``, keeping the raw strings only where the parsed values do not round-trip.

    Duplicates are matched on the raw strings, so ``5`` and ``05`` differ. Nearly all strings are in canonical
    form, and omitting those keeps the rows narrow for the shuffle.
    """
    parsed_df = raw_df.select(
        "row_seq",
        parse_booking_time("ts").alias("time"),
        parse_rider_id("number").alias("rider"),
        "ts",
        "number",
        *COORDINATES,
    )
    return parsed_df.selectExpr(
        "row_seq",
        "time AS ts",
        "rider AS number",
        "if(time IS NULL, ts, NULL) AS ts_spelling",
        "nullif(number, string(rider)) AS number_spelling",
        *COORDINATES,
    )


def deduplicate_bookings(parsed_df: DataFrame, within: Iterable[str] = ()) -> DataFrame:
    """Keep the last record of each parsed booking, with its number of ``copies`` and a ``reason`` if it is invalid.

    Validation runs after deduplication: if the last record is invalid, no earlier one replaces it. ``within`` lists
    extra columns that are equal across duplicates, so rows already partitioned by them are not shuffled again.
    """
    invalid_reason = first_rejection_reason(
        {
            "bad_number": col("number").isNull(),
            "bad_time": col("ts").isNull(),
            "bad_point": ~has_valid_coordinates(),
        }
    )
    deduplicated_df = keep_last(parsed_df, [*DEDUP_KEY, *within], copies=count("*"))
    return fence(
        deduplicated_df.select(
            *TYPED_BOOKINGS.names, "copies", invalid_reason.alias("reason")
        )
    )


def filter_valid_bookings(deduplicated_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``deduplicate_bookings`` as typed bookings."""
    return deduplicated_df.filter("reason IS NULL").select(*TYPED_BOOKINGS.names)


def to_typed_bookings(raw_df: DataFrame) -> DataFrame:
    """Parse the log's timestamps and rider ids, and drop duplicate and invalid rows."""
    return filter_valid_bookings(deduplicate_bookings(parse_log(raw_df)))


def with_booking_calendar(bookings: DataFrame) -> DataFrame:
    """Add the hour, minute, day, month, year and weekday of each booking."""
    return bookings.withColumns(calendar_fields(BOOKING_CALENDAR))


def with_trip_length(bookings: DataFrame, only: Column | None = None) -> DataFrame:
    """Add ``geodesic_distance`` in kilometres. If ``only`` is given, non-matching rows are skipped and get null."""
    distance = geodesic_km(PICKUP, DROP)
    distance_df = bookings.withColumn(
        "geodesic_distance", distance if only is None else when(only, distance)
    )
    return fence(distance_df, "geodesic_distance")


def has_valid_coordinates() -> Column:
    """Return whether both the pickup and drop-off coordinates are valid."""
    return is_valid_point(PICKUP) & is_valid_point(DROP)


def leaves(bbox: BoundingBox) -> Column:
    """Return whether a ride starts or ends outside the bounding box."""
    return is_outside(PICKUP, bbox) | is_outside(DROP, bbox)


def build_rule_conditions(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return each business rule's rejection condition, in priority order. Requires rider history and trip length.

    Gaps are computed once, before any rule is applied, so a rejected booking still suppresses the next one.
    """
    gap = col("gap_seconds")
    distance = col("geodesic_distance")
    return {
        "rebooking": (gap < rules.rebooking_seconds) & col("repeated_pickup"),
        "retry": gap < rules.retry_seconds,
        "short_trip": distance <= rules.short_trip_km,
        "outside_country": leaves(rules.country),
        "suspect_long": leaves(rules.state) & (distance > rules.long_trip_km),
    }


def first_rejection_reason(conditions: dict[str, Column]) -> Column:
    """Return the name of the first matching condition, or null."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def passes_rules(conditions: dict[str, Column], rule_names: Iterable[str]) -> Column:
    """Return whether none of the named rejection conditions match."""
    return reduce(lambda acc, name: acc & ~conditions[name], rule_names, lit(True))


def validate_bookings(
    bookings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add rider history to typed bookings, and set ``reason`` to the first business rule that rejects each one."""
    return apply_rules(with_rider_history(bookings), rules)


def apply_rules(bookings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add the trip length and rejection ``reason``. Requires ``gap_seconds`` and ``repeated_pickup``.

    Rebookings and retries, about half of a log, skip the distance calculation and get a null ``geodesic_distance``.
    """
    conditions = build_rule_conditions(rules)
    distance_df = with_trip_length(
        bookings, only=passes_rules(conditions, REPEAT_RULES)
    )
    return distance_df.withColumn("reason", first_rejection_reason(conditions))


def validate_log(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the last record of each booking in the log, with its ``copies`` and its rejection ``reason``, if any."""
    deduplicated_df = deduplicate_bookings(parse_log(raw_df))
    validated_df = validate_bookings(
        deduplicated_df.filter("reason IS NULL").drop("reason"), rules
    )
    return validated_df.unionByName(
        deduplicated_df.filter("reason IS NOT NULL"), allowMissingColumns=True
    )


def to_clean_table(bookings: DataFrame) -> DataFrame:
    """Add calendar fields and project to the clean table schema. Requires rider history and trip length."""
    return with_booking_calendar(bookings).select(*CLEAN_BOOKINGS.names)


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the bookings that passed validation, in the clean table schema."""
    return to_clean_table(validated_df.filter("reason IS NULL"))


def clean_log(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid ride requests in a raw log."""
    return select_accepted(validate_bookings(to_typed_bookings(raw_df), rules))


def removal_count_aggregates() -> list[Column]:
    """Return aggregates over ``validate_log`` output: ``raw_rows`` and a count named after each rejection reason."""
    raw_rows = "nvl(sum(copies), 0)"
    exprs = [f"{raw_rows} AS raw_rows", f"{raw_rows} - count(*) AS {DUPLICATE}"]
    exprs += [
        f"count_if(reason = '{reason}') AS {reason}"
        for reason in REJECTION_REASONS
        if reason != DUPLICATE
    ]
    return [F.expr(expr) for expr in exprs]


def label_raw_rows(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return every raw log row unchanged, with its rejection ``reason``, or null if it is accepted."""
    validated_df = validate_log(raw_df, rules).select("row_seq", "copies", "reason")
    reason = when(col("copies").isNull(), DUPLICATE).otherwise(col("reason"))
    return raw_df.join(validated_df, "row_seq", "left").select(
        *raw_df.columns, reason.alias("reason")
    )
