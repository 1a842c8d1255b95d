"""Build and validate the demand grid: one request count for every zone and half-hour slot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from slotcast.functions.geodesy import is_valid_point
from slotcast.functions.timeslots import (
    calendar_fields,
    in_period,
    slot_number,
    slot_start,
)
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.dedup import keep_first
from slotcast.schemas import DEMAND, DEMAND_GRID, PICKUP, SLOT_CALENDAR, ZONE, ZONE_SLOT
from slotcast.session import shuffle_partitions
from slotcast.settings import SLOTS_PER_DAY, Period

_GRID_ROWS_PER_TASK = 120_000


class IncompleteGridError(RuntimeError):
    """Raised when a grid does not have exactly one row for every zone and slot."""


def has_valid_time_and_pickup() -> Column:
    """Return whether a request has the timestamp and valid pickup coordinates needed to assign a slot and zone."""
    return col("ts").isNotNull() & is_valid_point(PICKUP)


def is_valid_request() -> Column:
    """Return whether a request has a timestamp, a valid pickup and a rider id, and so counts as demand."""
    return has_valid_time_and_pickup() & col("number").isNotNull()


def count_demand(requests: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count requests (not distinct riders) with a valid time and pickup as ``request_count`` per zone and slot."""
    return (
        zones.assign(requests.filter(has_valid_time_and_pickup()))
        .groupBy(ZONE, slot_number("ts").alias("slot"))
        .agg(count("number").alias("request_count"))
        .select(ZONE, slot_start("slot").alias("ts"), "request_count")
    )


def count_demand_with_audit(
    requests: DataFrame, zones: ZoneMap, period: Period
) -> DataFrame:
    """Count a period's demand like ``count_demand``, also accounting for every input row in the ``rows`` column.

    ``ts`` is null for requests outside the period. Both ``ts`` and the zone are null where ``is_locatable`` is false.
    A job can derive its counts, zones and report from this small table with a single scan of the requests.
    """
    group_keys = {
        "is_locatable": has_valid_time_and_pickup(),
        ZONE: when(has_valid_time_and_pickup(), zones.zone_of(PICKUP)),
        "slot": when(
            has_valid_time_and_pickup() & in_period(period), slot_number("ts")
        ),
    }
    return (
        requests.withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(count("number").alias("request_count"), count("*").alias("rows"))
        .select(
            ZONE,
            slot_start("slot").alias("ts"),
            "request_count",
            "rows",
            "is_locatable",
        )
    )


def deduplicate_demand(demand: DataFrame) -> DataFrame:
    """Keep the first loaded count per zone and slot, or the smallest if the table has no ``row_seq``.

    Duplicates are combined map-side before the shuffle. The result has at most 17,568 rows per zone per year
    regardless of ride volume, which keeps downstream windows and joins by zone safe from skew.
    """
    order_col = "row_seq" if "row_seq" in demand.columns else "request_count"
    return keep_first(demand, ZONE_SLOT, order_col).select(*DEMAND.names)


def get_distinct_zones(*tables: DataFrame) -> DataFrame:
    """Return the distinct zones across all the tables."""
    return reduce(DataFrame.union, (table.select(ZONE) for table in tables)).distinct()


def get_demand_period(demand: DataFrame) -> Period | None:
    """Return the period from the table's earliest slot to its latest, or None if it is empty."""
    first_slot, last_slot = demand.agg(
        slot_number(F.min("ts")), slot_number(F.max("ts"))
    ).first()
    return None if first_slot is None else Period.of_slots(first_slot, last_slot)


def build_zone_slot_spine(zones: DataFrame, period: Period) -> DataFrame:
    """Return one row with ``pickup_cluster`` and ``ts`` per zone and slot of the period. Zones must be distinct."""
    zone_days = _explode_zone_days(zones, period).repartition(ZONE, "day")
    return zone_days.select(ZONE, _explode_day_slots(period)).select(
        ZONE, slot_start("slot").alias("ts")
    )


def densify(
    counts: DataFrame, zones: DataFrame, zone_count: int, period: Period
) -> DataFrame:
    """Return the period's counts per zone and slot, zero-filling gaps for ``zones`` and flagging them ``was_missing``.

    Only the counts and one row per zone and day are shuffled, and the dense rows are exploded afterwards. Spark
    would size the partitions before that 48x expansion, so the partition count is derived from ``zone_count``.
    """
    num_partitions = 1 + zone_count * period.slots // _GRID_ROWS_PER_TASK
    slot = slot_number("ts")
    entries = counts.filter(in_period(period)).select(
        ZONE,
        floor(slot / SLOTS_PER_DAY).alias("day"),
        struct(slot, "request_count").alias("entry"),
    )
    request_count = try_element_at("counts", col("slot"))
    return (
        entries.unionByName(_explode_zone_days(zones, period), allowMissingColumns=True)
        .repartition(
            min(num_partitions, shuffle_partitions(counts.sparkSession)), ZONE, "day"
        )
        .groupBy(ZONE, "day")
        .agg(map_from_entries(collect_list("entry")).alias("counts"))
        .select(ZONE, "counts", _explode_day_slots(period))
        .select(
            ZONE,
            slot_start("slot").alias("ts"),
            coalesce(request_count, lit(0)).alias("request_count"),
            request_count.isNull().alias("was_missing"),
        )
    )


def to_demand_grid(demand: DataFrame) -> DataFrame:
    """Convert counts or predictions per zone and slot to the demand grid schema, adding the calendar fields."""
    return demand.withColumns(calendar_fields(SLOT_CALENDAR)).select(*DEMAND_GRID.names)


def validate_grid_completeness(
    grid: DataFrame, zone_count: int, period: Period
) -> None:
    """Raise unless the grid has exactly one row for each of ``zone_count`` zones and each slot of the period.

    Each zone-day is aggregated to a bitmask of the slots present, so the check shuffles one row for every 48.
    """
    slot = when(in_period(period), slot_number("ts"))
    stats = (
        grid.withColumn("slot", slot)
        .groupBy(ZONE, floor(col("slot") / SLOTS_PER_DAY))
        .agg(
            count("*").alias("rows"),
            expr(f"bit_or(shiftleft(1L, int(pmod(slot, {SLOTS_PER_DAY})))) AS mask"),
        )
        .selectExpr(
            "nvl(sum(rows), 0)",
            "nvl(sum(bit_count(mask)), 0)",
            f"count(DISTINCT {ZONE})",
        )
        .first()
    )
    expected_rows = zone_count * period.slots
    if tuple(stats) != (expected_rows, expected_rows, zone_count):
        raise IncompleteGridError(
            f"expected {zone_count} zones x {period.slots} slots = {expected_rows} rows, each key once, "
            f"but found {stats[0]} rows with {stats[1]} distinct keys of the period in {stats[2]} zones"
        )


def _explode_zone_days(zones: DataFrame, period: Period) -> DataFrame:
    first_day = period.first_slot // SLOTS_PER_DAY
    last_day = period.last_slot // SLOTS_PER_DAY
    return zones.selectExpr(
        ZONE, f"explode(sequence({first_day}L, {last_day}L)) AS day"
    )


def _explode_day_slots(period: Period) -> Column:
    first_slot = f"greatest(day * {SLOTS_PER_DAY}, {period.first_slot})"
    last_slot = f"least((day + 1) * {SLOTS_PER_DAY} - 1, {period.last_slot})"
    return expr(f"explode(sequence({first_slot}, {last_slot})) AS slot")
