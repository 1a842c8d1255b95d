"""Allocate each slot's available vehicles to zones in proportion to expected demand.

Rides are scanned once and pre-aggregated before the shuffle. After that a slot has at most one row per zone, so
every group is bounded by the validated size of the zone map, regardless of ride volume per zone or slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    posexplode_outer,
    row_number,
    sequence,
    struct,
    transform,
)

from slotcast.functions.timeslots import slot_number, slot_start
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.forecasts import get_lag_columns, predict_slots
from slotcast.schemas import DROP, PICKUP, ZONE, ZONE_SLOT
from slotcast.session import shuffle_partitions

# Demand is converted to fixed-point integers so that each slot's maximum falls between this value and twice it.
_FIXED_POINT_SCALE = 2.0**61


def allocate_vehicles(
    rides: DataFrame, zones: ZoneMap, model: TreeEnsemble
) -> DataFrame:
    """Return ``free_vehicles``, ``target_vehicles`` and ``shortfall`` per zone and slot that has or needs vehicles.

    Each ride frees a vehicle in its drop zone one slot after its request. ``expected_demand`` is the lag model's
    prediction from the zone's pickups in the preceding slots, clipped at 0. A negative shortfall is a surplus,
    and the shortfalls in a slot sum to 0.
    """
    lag_cols = get_lag_columns(model)
    window_size = model.rolling_window
    rolling_mean = expr(f"({' + '.join(lag_cols[:window_size])}) / {window_size}")
    states = _build_zone_states(rides, zones, lag_cols).withColumn(
        "rolling_mean", rolling_mean
    )
    forecast = predict_slots(states, model, "predicted").select(
        *ZONE_SLOT,
        greatest("predicted", lit(0.0)).alias("expected_demand"),
        "free_vehicles",
    )
    return (
        apportion_vehicles(forecast)
        .filter("free_vehicles > 0 OR target_vehicles > 0")
        .withColumn("shortfall", expr("target_vehicles - free_vehicles"))
    )


def apportion_vehicles(forecast: DataFrame) -> DataFrame:
    """Add ``target_vehicles`` by splitting each slot's ``free_vehicles`` in proportion to ``expected_demand``.

    Uses the largest remainder method, breaking ties by lowest zone id. If no zone has expected demand, vehicles
    stay where they are. Floating-point error would make equal remainders differ, so demand is scaled by a power
    of two to 62-bit integers, which are divided exactly.
    """
    slot_window = Window.partitionBy("ts")
    magnitude = F.pow(2.0, floor(log2(F.max("expected_demand").over(slot_window))))
    units = (
        (col("expected_demand") / magnitude * _FIXED_POINT_SCALE)
        .cast("long")
        .cast("decimal(19, 0)")
    )
    supply = F.sum("free_vehicles").over(slot_window)
    unallocated = supply - F.sum("rounded_down").over(slot_window)
    gets_extra_vehicle = row_number().over(
        slot_window.orderBy(desc("remainder"), ZONE)
    ) <= col("left_over")
    target = coalesce(
        col("rounded_down") + gets_extra_vehicle.cast("long"), col("free_vehicles")
    )
    return (
        forecast.withColumn("units", units)
        .withColumns(
            {
                "claim": col("units") * supply.cast("decimal(18, 0)"),
                "all_units": F.sum("units").over(slot_window),
            }
        )
        .withColumns(
            {
                "rounded_down": expr("claim div all_units"),
                "remainder": expr("claim % all_units"),
            }
        )
        .withColumn("left_over", unallocated)
        .select(*forecast.columns, target.alias("target_vehicles"))
    )


def _build_zone_states(
    rides: DataFrame, zones: ZoneMap, lag_cols: list[str]
) -> DataFrame:
    """Return ``free_vehicles`` and lagged pickup counts for every zone, in each slot that has available vehicles.

    The partition count is set explicitly because Spark would size the partitions before idle zones are added.
    """
    measures = {"free_vehicles": "sum(if(back = 1, drops, 0))"}
    measures |= {
        name: f"sum(if(back = {lag}, pickups, 0))"
        for lag, name in enumerate(lag_cols, start=1)
    }
    all_zones = expr(f"array({', '.join(f'{zone}L' for zone in zones.zones)})").cast(
        "array<long>"
    )

    def build_idle_state(zone: Column) -> Column:
        return struct(
            zone.alias(ZONE), *(lit(0).cast("long").alias(name) for name in measures)
        )

    idle_zones = transform(
        array_except(all_zones, col("active")[ZONE]), build_idle_state
    )
    return (
        _count_pickups_and_drops(rides, zones)
        .withColumn("back", explode(sequence(lit(1), lit(len(lag_cols)))))
        .withColumn("ts", slot_start(col("slot") + col("back")))
        .repartition(shuffle_partitions(rides.sparkSession), "ts")
        .groupBy(*ZONE_SLOT)
        .agg(*(expr(measure).alias(name) for name, measure in measures.items()))
        .groupBy("ts")
        .agg(
            collect_list(struct(ZONE, *measures)).alias("active"),
            F.sum("free_vehicles").alias("fleet"),
        )
        .filter("fleet > 0")
        .select("ts", inline(concat("active", idle_zones)))
    )


def _count_pickups_and_drops(rides: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count pickups and drops per zone and request ``slot``."""
    endpoint_zones = array(zones.zone_of(PICKUP), zones.zone_of(DROP))
    return (
        rides.select(slot_number("ts").alias("slot"), endpoint_zones.alias("ends"))
        .select("slot", posexplode_outer("ends").alias("end_no", ZONE))
        .filter(col(ZONE).isNotNull())
        .groupBy(ZONE, "slot")
        .agg(
            expr("count_if(end_no = 0) AS pickups"),
            expr("count_if(end_no = 1) AS drops"),
        )
    )
