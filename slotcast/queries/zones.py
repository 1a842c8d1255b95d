"""Queries that fit pickup zones and compute zone-level demand and ride metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from slotcast.functions.timeslots import floor_to_slot
from slotcast.models.zone_map import ZoneMap
from slotcast.models.zoning import WeightedPickups
from slotcast.operators import connected_cells, service_areas, zone_reports
from slotcast.operators.grid import count_demand
from slotcast.plans import preparation
from slotcast.queries.standard import SERVICE_YEAR, Tables
from slotcast.schemas import DEMAND_GRID, ZONE
from slotcast.settings import CITY, Period
from slotcast.sources.storage import create_scratch_dir
from slotcast.sources.tables import write_table


def fit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into 50 zones, save and reload the zone map, and return the load per zone."""
    pickups = WeightedPickups(Tables(spark, data_dir).read("ride_requests"))
    return pickups.load_per_zone(
        pickups.fit().save(spark, create_scratch_dir(spark, "zone-map"))
    )


def zone_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit maps of 10 to 90 zones and report their centre spacing, to help choose the zone count."""
    return zone_reports.sweep_spacing(
        spark, WeightedPickups(Tables(spark, data_dir).read("ride_requests")).sweep()
    )


def refine_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the saved zone map on current pickups, preserving the zone ids used by the demand models."""
    rides, zones = _load_rides_and_zones(spark, data_dir)
    pickups = WeightedPickups(rides)
    return pickups.reassignments(
        zones, pickups.refine(zones).save(spark, create_scratch_dir(spark, "zone-map"))
    )


def prepare_demand(
    spark: SparkSession, data_dir: str, period: Period = SERVICE_YEAR
) -> DataFrame:
    """Fit new zones and return their demand grid, read back from gzip CSV and joined to the zone centres."""
    requests_path = Tables(spark, data_dir).path("ride_requests")
    output_dir = create_scratch_dir(spark, "demand")
    grid = preparation.prepare_demand(
        spark, requests_path, f"{output_dir}/zones", f"{output_dir}/grid", period
    ).table
    centres = ZoneMap.load(spark, f"{output_dir}/zones").to_table(spark)
    return grid.join(broadcast(centres), ZONE).select(*DEMAND_GRID.names, "lat", "lng")


def demand_grid(
    spark: SparkSession, data_dir: str, period: Period = SERVICE_YEAR
) -> DataFrame:
    """Write the dense half-hourly demand grid for the saved zone map and read it back."""
    return preparation.write_grid(
        *_load_rides_and_zones(spark, data_dir),
        create_scratch_dir(spark, "grid"),
        period,
    ).table


def demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per zone and slot across all dates. This is the sparse grid: zero counts are omitted."""
    return count_demand(*_load_rides_and_zones(spark, data_dir))


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request with its pickup zone and slot start time."""
    rides, zones = _load_rides_and_zones(spark, data_dir)
    return zones.assign(rides).select(
        "row_seq", "number", ZONE, floor_to_slot("ts").alias("slot_start")
    )


def zone_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the saved zone centres and flag neighbouring zones."""
    return zone_reports.centre_distances(Tables(spark, data_dir).read("zone_centres"))


def zone_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved zone's request volume, pickup-to-centre distances and spacing from other zones."""
    return zone_reports.zone_spacing(*_load_rides_and_zones(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, distinct riders and mean trip length per origin-destination zone pair."""
    return zone_reports.zone_flows(*_load_rides_and_zones(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drops minus pickups per zone, weekday and hour to show vehicle surpluses and shortages."""
    return zone_reports.zone_net_flow(*_load_rides_and_zones(spark, data_dir))


def approx_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct riders per zone from stored monthly sketches."""
    sketches = zone_reports.monthly_rider_sketches(
        *_load_rides_and_zones(spark, data_dir)
    )
    return zone_reports.estimate_distinct_riders(
        write_table(sketches, create_scratch_dir(spark, "rider-sketches"))
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of trip length per pickup zone, to evaluate the distance rules."""
    return zone_reports.trip_length_quantiles(*_load_rides_and_zones(spark, data_dir))


def service_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups, drops and riders in each geofence. Geofences may overlap."""
    tables = Tables(spark, data_dir)
    return service_areas.service_area_counts(
        tables.read("ride_requests"), tables.read("service_areas")
    )


def expansion_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of demand outside the home city as candidates for new service areas."""
    return connected_cells.find_expansion_areas(
        Tables(spark, data_dir).read("ride_requests"), CITY
    )


def _load_rides_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ZoneMap]:
    tables = Tables(spark, data_dir)
    return tables.read("ride_requests"), tables.zone_map()
