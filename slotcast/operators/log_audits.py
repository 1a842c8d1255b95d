"""Data quality reports on the booking log and the impact of each cleaning rule."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from slotcast.functions.geodesy import geodesic_km, haversine_miles, is_outside
from slotcast.functions.parsing import nan_to_null, parse_rider_id
from slotcast.models.zone_map import ZoneMap
from slotcast.operators import cleaning
from slotcast.operators.dedup import keep_last
from slotcast.operators.fence import fence
from slotcast.operators.rider_history import with_gaps, with_rider_history
from slotcast.schemas import (
    BOOKING_RECORD,
    COORDINATES,
    DROP,
    PICKUP,
    TYPED_BOOKINGS,
    ZONE,
)
from slotcast.settings import DEFAULT_RULES, BoundingBox, CleaningRules

NEAR_ANTIPODAL_MILES = 12_000


def profile_log(raw_log: DataFrame) -> DataFrame:
    """Count filled and missing values in the deduplicated log, before and after parsing, per column and for ``all``."""
    is_missing = {name: nan_to_null(name).isNull() for name in COORDINATES}
    is_missing |= {name: col(name).isNull() for name in ("ts", "number")}
    is_missing_raw = is_missing | {
        name: is_missing[name] & expr(f"nvl({name}_spelling, '') = ''")
        for name in ("ts", "number")
    }
    counts = keep_last(cleaning.parse_log(raw_log), cleaning.DEDUP_KEY).agg(
        count("*").alias("bookings"),
        *(
            count_if(is_missing_raw[name]).alias(f"{name}_as_read")
            for name in BOOKING_RECORD.names
        ),
        *(
            count_if(is_missing[name]).alias(f"{name}_parsed")
            for name in BOOKING_RECORD.names
        ),
    )

    def build_row(
        label: str, parsed_type: str | None, columns: Sequence[str]
    ) -> Column:
        missing_count = sum(col(f"{name}_as_read") for name in columns)
        return struct(
            lit(label).alias("column_name"),
            lit(parsed_type).cast("string").alias("parsed_type"),
            (col("bookings") * len(columns) - missing_count).alias("filled_as_read"),
            missing_count.alias("missing_as_read"),
            sum(col(f"{name}_parsed") for name in columns).alias("missing_parsed"),
        )

    report_rows = [
        build_row(name, TYPED_BOOKINGS[name].dataType.simpleString(), [name])
        for name in BOOKING_RECORD.names
    ]
    return counts.select(
        inline(array(*report_rows, build_row("all", None, BOOKING_RECORD.names)))
    )


def cleaning_funnel(
    raw_log: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``removed`` and ``remaining`` row counts for each cleaning step, in order."""
    steps = [
        f"""struct({step_no} AS step_no, '{reason}' AS step_name, {reason} AS removed,
                   raw_rows - ({" + ".join(cleaning.REJECTION_REASONS[:step_no])}) AS remaining)"""
        for step_no, reason in enumerate(cleaning.REJECTION_REASONS, start=1)
    ]
    counts = cleaning.validate_log(raw_log, rules).agg(
        *cleaning.removal_count_aggregates()
    )
    return counts.selectExpr(f"inline(array({', '.join(steps)}))")


def gap_histogram(bookings: DataFrame) -> DataFrame:
    """Count typed bookings by time since the rider's previous booking, in whole minutes and in whole hours."""
    unpivot_expr = "stack(2, 'minute', booking_time_diff_min, 'hour', booking_time_diff_hr) AS (gap_unit, gap_length)"
    return (
        with_gaps(bookings)
        .selectExpr(unpivot_expr)
        .groupBy("gap_unit", "gap_length")
        .agg(count("*").alias("bookings"))
    )


def short_distance_histogram(
    validated_bookings: DataFrame, max_km: float = 0.5
) -> DataFrame:
    """Count short trips by distance in metres, excluding repeat bookings."""
    distance_km = col("geodesic_distance")
    return (
        validated_bookings.filter(distance_km <= max_km)
        .groupBy(F.round(distance_km * 1000).cast("int").alias("distance_m"))
        .agg(count("*").alias("trips"))
    )


def trip_distances(rides: DataFrame) -> DataFrame:
    """Add ``haversine_miles``, ``near_antipodal`` and ``geodesic_distance``; all null unless both endpoints are valid.

    Near-antipodal endpoints indicate a sign error rather than a real trip, so their geodesic distance is null.
    """
    return (
        rides.withColumn(
            "haversine_miles",
            when(cleaning.has_valid_coordinates(), haversine_miles(PICKUP, DROP)),
        )
        .withColumn("near_antipodal", col("haversine_miles") > NEAR_ANTIPODAL_MILES)
        .withColumn(
            "geodesic_distance", when(~col("near_antipodal"), geodesic_km(PICKUP, DROP))
        )
    )


def find_rides_outside_boxes(
    rides: DataFrame, boxes: Mapping[str, BoundingBox]
) -> DataFrame:
    """Return one row per ride and ``box_name`` for which ``pickup_outside`` or ``drop_outside`` is true."""
    checks = [
        struct(
            lit(name).alias("box_name"),
            is_outside(PICKUP, box).alias("pickup_outside"),
            is_outside(DROP, box).alias("drop_outside"),
        )
        for name, box in boxes.items()
    ]
    return rides.select("*", inline(array(*checks))).filter(
        "pickup_outside OR drop_outside"
    )


def geofence_audit(rides: DataFrame, boxes: Mapping[str, BoundingBox]) -> DataFrame:
    """Count out-of-bounds rides and their distinct riders per bounding box and ``ride_end`` (pickup, drop, either)."""
    cases = []
    for name, box in boxes.items():
        pickup_outside = is_outside(PICKUP, box)
        drop_outside = is_outside(DROP, box)
        conditions = {
            "pickup": pickup_outside,
            "drop": drop_outside,
            "either": pickup_outside | drop_outside,
        }
        cases += [
            ({"box_name": name, "ride_end": endpoint}, condition)
            for endpoint, condition in conditions.items()
        ]
    return _count_by_condition(rides, cases, "rides")


def threshold_sensitivity(
    bookings: DataFrame,
    rebooking_minutes: Sequence[int] = (60, 120),
    retry_minutes: Sequence[int] = (4, 8),
    short_trip_metres: Sequence[int] = (50, 500),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the typed bookings ``kept`` and their ``riders`` for every combination of thresholds, in one pass."""
    cases = []
    for rebooking, retry, short_trip in product(
        rebooking_minutes, retry_minutes, short_trip_metres
    ):
        trial_rules = CleaningRules(60 * rebooking, 60 * retry, short_trip / 1000)
        labels = {
            "rebooking_minutes": rebooking,
            "retry_minutes": retry,
            "short_trip_m": short_trip,
        }
        cases.append(
            (
                labels,
                cleaning.passes_rules(
                    cleaning.build_rule_conditions(trial_rules),
                    ["rebooking", "retry", "short_trip"],
                ),
            )
        )

    candidates = with_rider_history(bookings).filter(
        col("gap_seconds") >= 60 * min(retry_minutes)
    )
    passes_geo_rules = cleaning.passes_rules(
        cleaning.build_rule_conditions(rules), ["outside_country", "suspect_long"]
    )
    return _count_by_condition(
        cleaning.with_trip_length(candidates).filter(passes_geo_rules), cases, "kept"
    )


def rider_rule_report(validated_bookings: DataFrame) -> DataFrame:
    """Count each rider's ``attempts``, bookings rejected per business rule, bookings ``kept`` and ``active_days``."""
    reason = col("reason")
    aliases = {
        "rebooking": "rebookings",
        "retry": "retries",
        "short_trip": "short_trips",
    }
    rules = (*cleaning.REPEAT_RULES, *cleaning.TRIP_RULES)
    return validated_bookings.groupBy("number").agg(
        count("*").alias("attempts"),
        *(count_if(reason == rule).alias(aliases.get(rule, rule)) for rule in rules),
        count_if(reason.isNull()).alias("kept"),
        count_distinct("booking_day").alias("active_days"),
    )


def demand_inflation(validated_bookings: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return logged ``attempts``, valid ``requests`` and their ratio per pickup zone and hour of day."""
    return (
        zones.assign(validated_bookings)
        .groupBy(ZONE, hour("ts").alias("hour"))
        .agg(
            count("*").alias("attempts"),
            count_if(col("reason").isNull()).alias("requests"),
        )
        .withColumn("inflation", try_divide("attempts", "requests"))
    )


def heavy_riders(raw_log: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return ``attempts`` for riders with at least ``1 / share_denominator`` of the rows that have a parseable id."""
    riders = fence(raw_log.select(parse_rider_id("number").alias("number"))).filter(
        "number IS NOT NULL"
    )
    attempts = riders.groupBy("number").agg(count("*").alias("attempts"))
    total = attempts.agg(F.sum("attempts")).scalar()
    return attempts.filter(col("attempts") * share_denominator >= total)


def _count_by_condition(
    rides: DataFrame, cases: Sequence[tuple[dict, Column]], count_col: str
) -> DataFrame:
    """Count matching rides and their distinct ``riders``, returning one row per ``(labels, condition)`` case.

    Aggregating per rider first gives all the distinct counts from one shuffle, without replicating rides per case.
    """
    rider_counts = rides.groupBy("number").agg(
        *(
            count_if(condition).alias(f"case_{index}")
            for index, (_, condition) in enumerate(cases)
        )
    )
    report_rows = [
        struct(
            *(lit(value).alias(name) for name, value in labels.items()),
            expr(f"nvl(sum(case_{index}), 0)").alias(count_col),
            expr(f"count_if(case_{index} > 0)").alias("riders"),
        )
        for index, (labels, _) in enumerate(cases)
    ]
    return rider_counts.agg(array(*report_rows).alias("lines")).select(inline("lines"))
