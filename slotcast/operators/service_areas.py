"""Count rides inside many overlapping geofence boxes without a cross join.

Uses a multi-resolution grid as a spatial index. Each box is indexed by the few cells it intersects at the level
that matches its size, so an equi-join on the cell key compares each point only with nearby boxes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    when,
)

from slotcast.operators.lookup import Lookup

# Cells are 4^level degrees wide. Dividing by a power of two is exact, so boxes and points map to cells consistently.
_FINEST_LEVEL = -4
_CELL_KEY = ["level", "cell_lat", "cell_lng"]
_COUNT_COLUMNS = ["pickups", "drops", "inner_rides", "riders"]


def service_area_counts(rides: DataFrame, areas: DataFrame) -> DataFrame:
    """Count ``pickups``, ``drops``, ``inner_rides`` and distinct ``riders`` picked up strictly inside each area."""
    spatial_index = Lookup(_index_areas_by_cell(areas), _CELL_KEY)
    levels = [
        level for (level,) in spatial_index.table.select("level").distinct().collect()
    ]
    endpoints = (
        rides.selectExpr(
            "*",
            "stack(2, true, pick_lat, pick_lng, false, drop_lat, drop_lng) AS (is_pickup, lat, lng)",
        )
        .withColumn("level", explode(lit(levels).cast("array<bigint>")))
        .withColumns({"cell_lat": _cell_index("lat"), "cell_lng": _cell_index("lng")})
    )
    is_pickup = col("is_pickup")
    counts = (
        spatial_index.join(endpoints, spread_by=["number", "ts"])
        .filter(_is_inside("lat", "lng"))
        .groupBy("area_id")
        .agg(
            count_if(is_pickup).alias("pickups"),
            count_if(~is_pickup).alias("drops"),
            count_if(is_pickup & _is_inside("drop_lat", "drop_lng")).alias(
                "inner_rides"
            ),
            count_distinct(when(is_pickup, col("number"))).alias("riders"),
        )
    )
    return (
        areas.select("area_id", "area_name")
        .join(counts, "area_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def _index_areas_by_cell(areas: DataFrame) -> DataFrame:
    """Clip each box to the valid coordinate range and return one row per cell it intersects (at most 5 x 5)."""
    clipped_areas = areas.drop("area_name").selectExpr(
        "*",
        "greatest(min_lat, -90) AS south",
        "least(max_lat, 90) AS north",
        "greatest(min_lng, -180) AS west",
        "least(max_lng, 180) AS east",
    )
    extent = expr("greatest(north - south, east - west)")
    return (
        clipped_areas.filter("south <= north AND west <= east")
        .withColumn("level", greatest(floor(log2(extent) / 2), lit(_FINEST_LEVEL)))
        .withColumn(
            "cell_lat", explode(sequence(_cell_index("south"), _cell_index("north")))
        )
        .withColumn(
            "cell_lng", explode(sequence(_cell_index("west"), _cell_index("east")))
        )
        .drop("south", "north", "west", "east")
    )


def _cell_index(coordinate_col: str) -> Column:
    return expr(
        f"shiftright(floor({coordinate_col} * {4**-_FINEST_LEVEL}), 2 * int(level - {_FINEST_LEVEL}))"
    )


def _is_inside(lat: str, lng: str) -> Column:
    return expr(
        f"min_lat < {lat} AND {lat} < max_lat AND min_lng < {lng} AND {lng} < max_lng"
    )
