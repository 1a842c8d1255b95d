"""Zone map reports: centre spacing and rides within and between zones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    year,
)

from slotcast.functions.geodesy import haversine_miles
from slotcast.functions.timeslots import calendar_fields
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.cleaning import with_trip_length
from slotcast.operators.fence import fence
from slotcast.operators.lookup import Lookup
from slotcast.schemas import DOUBLE, DROP, INT, LONG, PICKUP, ZONE, schema_of
from slotcast.sources.small_tables import create_small_table

NEAR_MILES = 2.0

# 2^14 registers give a standard error below 1%.
RIDER_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000

_SWEEP_CENTRES_SCHEMA = schema_of(k=INT, pickup_cluster=LONG, lat=DOUBLE, lng=DOUBLE)


def centre_distances(centres: DataFrame, map_key_cols: Sequence[str] = ()) -> DataFrame:
    """Compute pairwise distances in ``miles`` between each map's distinct centres, with an ``is_near`` flag.

    Producing all pairs requires a nested-loop self-join. One side is broadcast if its measured size allows.
    """
    from_centres = centres.select(
        *map_key_cols, col(ZONE).alias("from_cluster"), "lat", "lng"
    )
    to_centres = centres.select(*map_key_cols, ZONE, "lat", "lng").toDF(
        *map_key_cols, "to_cluster", "to_lat", "to_lng"
    )
    return (
        Lookup(to_centres, map_key_cols)
        .join(from_centres)
        .filter("from_cluster != to_cluster")
        .withColumn("miles", haversine_miles(("lat", "lng"), ("to_lat", "to_lng")))
        .select(
            *map_key_cols,
            "from_cluster",
            "to_cluster",
            "miles",
            (col("miles") < NEAR_MILES).alias("is_near"),
        )
    )


def sweep_spacing(spark: SparkSession, maps_by_k: Mapping[int, ZoneMap]) -> DataFrame:
    """Return the centres and map-level spacing statistics for each zone count ``k``.

    ``avg_near`` and ``avg_far`` are the mean numbers of other centres within and beyond two miles, rounded up.
    """
    rows = [
        (k, *centre) for k, zone_map in maps_by_k.items() for centre in zone_map.centres
    ]
    centres = create_small_table(spark, rows, _SWEEP_CENTRES_SCHEMA)
    spacing = (
        _with_spacing(centres, ["k"])
        .groupBy("k")
        .agg(
            ceil(avg("near_zones")).alias("avg_near"),
            ceil(avg("far_zones")).alias("avg_far"),
            F.min("nearest_miles").alias("min_miles"),
        )
    )
    return centres.join(spacing, "k")


def zone_spacing(requests: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Compute centre spacing, request and rider counts, and pickup-to-centre distances per zone."""
    centres = zone_map.to_table(requests.sparkSession)
    pickup_stats = (
        fence(zone_map.assign(requests), ZONE)
        .join(broadcast(centres), ZONE)
        .withColumn("miles", haversine_miles(PICKUP, ("lat", "lng")))
        .groupBy(ZONE)
        .agg(
            count("*").alias("requests"),
            count_distinct("number").alias("riders"),
            avg("miles").alias("mean_pickup_miles"),
            F.max("miles").alias("max_pickup_miles"),
        )
    )
    return (
        _with_spacing(centres, [])
        .drop("lat", "lng")
        .join(pickup_stats, ZONE, "left")
        .fillna(0, ["requests", "riders"])
    )


def zone_flows(rides: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Build the origin-destination table: ``rides``, ``riders`` and ``mean_km`` per pickup zone and drop zone."""
    return (
        _with_pickup_and_drop_zones(with_trip_length(rides), zone_map)
        .groupBy(ZONE, "drop_cluster")
        .agg(
            count("*").alias("rides"),
            count_distinct("number").alias("riders"),
            avg("geodesic_distance").alias("mean_km"),
        )
    )


def zone_net_flow(rides: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Compute ``pickups``, ``drops`` and ``net_inflow`` (drops minus pickups) for every zone, weekday and hour."""
    ride_events = (
        _with_pickup_and_drop_zones(rides, zone_map)
        .withColumns(calendar_fields(["dayofweek", "hour"]))
        .selectExpr(
            "dayofweek",
            "hour",
            f"stack(2, {ZONE}, 1, 0, drop_cluster, 0, 1) AS ({ZONE}, pickups, drops)",
        )
    )
    weekly_spine = (
        zone_map.to_table(rides.sparkSession)
        .selectExpr(ZONE, "explode(sequence(0, 6)) AS dayofweek")
        .selectExpr(
            "*", "explode(sequence(0, 23)) AS hour", "0 AS pickups", "0 AS drops"
        )
    )
    return (
        ride_events.unionByName(weekly_spine)
        .groupBy(ZONE, "dayofweek", "hour")
        .agg(F.sum("pickups").alias("pickups"), F.sum("drops").alias("drops"))
        .withColumn("net_inflow", col("drops") - col("pickups"))
    )


def monthly_rider_sketches(requests: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Count ``requests`` and build a mergeable HyperLogLog ``sketch`` of riders per zone and month."""
    return (
        zone_map.assign(requests)
        .groupBy(ZONE, year("ts").alias("year"), month("ts").alias("month"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("number", RIDER_SKETCH_BITS).alias("sketch"),
        )
        .select(
            ZONE,
            format_string("%04d-%02d", "year", "month").alias("period_name"),
            "requests",
            "sketch",
        )
    )


def estimate_distinct_riders(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into ``requests`` and estimated ``riders`` per zone, by month and overall (``all``)."""
    return (
        sketches.groupingSets([[ZONE, "period_name"], [ZONE]], ZONE, "period_name")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("riders"),
        )
        .fillna({"period_name": "all"})
    )


def trip_length_quantiles(
    rides: DataFrame, zone_map: ZoneMap, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count ``rides`` and compute approximate trip length percentiles (``p50_km`` etc.) per pickup zone."""
    quantiles = percentile_approx(
        "geodesic_distance", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        zone_map.assign(with_trip_length(rides))
        .groupBy(ZONE)
        .agg(
            count("*").alias("rides"),
            *(quantiles[i].alias(f"p{pct}_km") for i, pct in enumerate(percentiles)),
        )
    )


def _with_pickup_and_drop_zones(rides: DataFrame, zone_map: ZoneMap) -> DataFrame:
    return rides.withColumns(
        {ZONE: zone_map.zone_of(PICKUP), "drop_cluster": zone_map.zone_of(DROP)}
    )


def _with_spacing(centres: DataFrame, map_key_cols: list[str]) -> DataFrame:
    spacing = (
        centre_distances(centres, map_key_cols)
        .groupBy(*map_key_cols, col("from_cluster").alias(ZONE))
        .agg(
            count_if("is_near").alias("near_zones"),
            count_if(~col("is_near")).alias("far_zones"),
            F.min("miles").alias("nearest_miles"),
        )
    )
    return centres.join(spacing, [*map_key_cols, ZONE], "left").fillna(
        0, ["near_zones", "far_zones"]
    )
