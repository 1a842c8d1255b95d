"""DuckDB SQL equivalents of the ``slotcast.queries.zones`` queries that involve no fitting or estimation."""

from slotcast.queries.shared_sql import (
    SLOT_FIELDS,
    SLOT_START,
    great_circle_miles,
    is_outside_box,
    with_trip_length,
    zone_of,
)
from slotcast.settings import CITY

_ZONED_CTE = f"""zoned AS MATERIALIZED (
    SELECT *, {zone_of("pick")} AS pickup_cluster, {zone_of("drop")} AS drop_cluster FROM ride_requests)"""

ASSIGN_ZONES = f"WITH {_ZONED_CTE} SELECT row_seq, number, pickup_cluster, {SLOT_START} AS slot_start FROM zoned"

DEMAND_COUNTS = f"""WITH {_ZONED_CTE}
SELECT pickup_cluster, {SLOT_START} AS ts, count(*) AS request_count FROM zoned GROUP BY ALL"""

DEMAND_GRID = f"""WITH counts AS ({DEMAND_COUNTS}),
spine AS (
    SELECT pickup_cluster, unnest(range(TIMESTAMP '2020-03-26', TIMESTAMP '2021-03-27', INTERVAL 30 MINUTE)) AS ts
    FROM zone_centres)
SELECT ts, pickup_cluster, coalesce(counts.request_count, 0) AS request_count, {SLOT_FIELDS}
FROM spine LEFT JOIN counts USING (pickup_cluster, ts)"""

ZONE_PAIR_DISTANCES = f"""
SELECT a.pickup_cluster AS from_cluster, b.pickup_cluster AS to_cluster,
       {great_circle_miles("a.lat", "a.lng", "b.lat", "b.lng")} AS miles, miles < 2 AS is_near
FROM zone_centres AS a JOIN zone_centres AS b ON a.pickup_cluster != b.pickup_cluster"""

ZONE_SPACING = f"""WITH {_ZONED_CTE},
spacing AS (
    SELECT pickup_cluster, count(*) FILTER (is_near) AS near_zones, count(*) FILTER (NOT is_near) AS far_zones,
           min(miles) AS nearest_miles
    FROM zone_centres LEFT JOIN ({ZONE_PAIR_DISTANCES}) ON pickup_cluster = from_cluster GROUP BY ALL),
pickups AS (
    SELECT pickup_cluster, number, {great_circle_miles("pick_lat", "pick_lng", "lat", "lng")} AS miles
    FROM zoned JOIN zone_centres USING (pickup_cluster))
SELECT spacing.*, count(number) AS requests, count(DISTINCT number) AS riders,
       avg(miles) AS mean_pickup_miles, max(miles) AS max_pickup_miles
FROM spacing LEFT JOIN pickups USING (pickup_cluster) GROUP BY ALL"""

ZONE_FLOWS = f"""WITH {_ZONED_CTE}
SELECT pickup_cluster, drop_cluster, count(*) AS rides, count(DISTINCT number) AS riders,
       avg(geodesic_distance) AS mean_km
FROM {with_trip_length("zoned")} GROUP BY ALL"""

ZONE_NET_FLOW = f"""WITH {_ZONED_CTE},
week AS (SELECT *, unnest(range(24))::INT AS hour
         FROM (SELECT pickup_cluster, unnest(range(7))::INT AS dayofweek FROM zone_centres))
SELECT week.*, count(*) FILTER (zoned.pickup_cluster = week.pickup_cluster) AS pickups,
       count(*) FILTER (drop_cluster = week.pickup_cluster) AS drops, drops - pickups AS net_inflow
FROM week LEFT JOIN zoned ON isodow(ts) - 1 = week.dayofweek AND hour(ts) = week.hour GROUP BY 1, 2, 3"""

EXACT_DISTINCT_RIDERS = f"""WITH {_ZONED_CTE}
SELECT pickup_cluster, period_name, count(*) AS requests, count(DISTINCT number) AS riders
FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period_name FROM zoned) GROUP BY ALL"""

SORTED_TRIP_LENGTHS = f"""WITH {_ZONED_CTE}
SELECT pickup_cluster, list(geodesic_distance ORDER BY geodesic_distance) AS lengths
FROM {with_trip_length("zoned")} GROUP BY ALL"""

SERVICE_AREA_COUNTS = """
WITH hits AS (
    SELECT area_id, number,
           min_lat < pick_lat AND pick_lat < max_lat AND min_lng < pick_lng AND pick_lng < max_lng AS starts,
           min_lat < drop_lat AND drop_lat < max_lat AND min_lng < drop_lng AND drop_lng < max_lng AS stops
    FROM service_areas JOIN ride_requests ON min_lat < greatest(pick_lat, drop_lat))
SELECT area_id, area_name, count(*) FILTER (starts) AS pickups, count(*) FILTER (stops) AS drops,
       count(*) FILTER (starts AND stops) AS inner_rides, count(DISTINCT number) FILTER (starts) AS riders
FROM service_areas LEFT JOIN hits USING (area_id) GROUP BY ALL"""

EXPANSION_AREAS = f"""WITH RECURSIVE visits AS (
    SELECT [floor(pick_lat * 100)::INT, floor(pick_lng * 100)::INT] AS cell, number
    FROM ride_requests WHERE {is_outside_box("pick", CITY)}),
cells AS (SELECT DISTINCT cell FROM visits),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour FROM cells AS a JOIN cells AS b
      ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
reached AS (
    SELECT cell, cell AS source FROM links GROUP BY cell HAVING cell = min(neighbour)
    UNION SELECT neighbour, source FROM reached JOIN links USING (cell)),
areas AS (SELECT cell, min(source) AS area FROM reached GROUP BY cell)
SELECT area[1] AS cell_lat, area[2] AS cell_lng, count(DISTINCT cell) AS cells, count(*) AS requests,
       count(DISTINCT number) AS riders
FROM visits JOIN areas USING (cell) GROUP BY area"""

_LLOYD_ITERATION_CTES = ", ".join(
    f"""nearest_{iteration} AS MATERIALIZED (
        SELECT row_seq, pick_lat, pick_lng, {zone_of("pick", f"centres_{iteration}")} AS pickup_cluster FROM ride_requests),
    centres_{iteration + 1} AS MATERIALIZED (
        SELECT pickup_cluster, coalesce(avg(pick_lat), min(lat)) AS lat, coalesce(avg(pick_lng), min(lng)) AS lng
        FROM centres_{iteration} LEFT JOIN nearest_{iteration} USING (pickup_cluster) GROUP BY pickup_cluster)"""
    for iteration in range(11)
)

REFINE_ZONES = f"""WITH centres_0 AS (SELECT * FROM zone_centres), {_LLOYD_ITERATION_CTES}
SELECT centres_10.*, count(row_seq) AS requests,
       count(*) FILTER (nearest_0.pickup_cluster != centres_10.pickup_cluster) AS gained
FROM centres_10 LEFT JOIN nearest_10 USING (pickup_cluster) LEFT JOIN nearest_0 USING (row_seq) GROUP BY ALL"""
