"""DuckDB SQL reference queries for ``slotcast.queries.bookings``."""

from slotcast.queries.shared_sql import (
    PARSED_RIDER,
    PARSED_TIME,
    VALID_COORDINATES,
    great_circle_miles,
    is_outside_box,
    with_trip_length,
    zone_of,
)
from slotcast.settings import CITY, COUNTRY, STATE

_COORDINATE_COLUMNS = "pick_lat, pick_lng, drop_lat, drop_lng"

_CALENDAR_COLUMNS = """hour(ts)::INT AS hour, minute(ts)::INT AS mins, day(ts)::INT AS day, month(ts)::INT AS month,
    year(ts)::INT AS year, (isodow(ts) - 1)::INT AS dayofweek"""

_TYPED_CTE = f"""parsed AS (
    SELECT *, {PARSED_TIME} AS booked_at, {PARSED_RIDER} AS rider,
           CASE WHEN row_seq < max(row_seq) OVER (PARTITION BY ts, number) THEN 'duplicate'
                WHEN rider IS NULL THEN 'bad_number'
                WHEN booked_at IS NULL THEN 'bad_time'
                WHEN NOT {VALID_COORDINATES} THEN 'bad_point' END AS defect
    FROM raw_bookings),
typed AS MATERIALIZED (SELECT row_seq, booked_at AS ts, rider AS number, {_COORDINATE_COLUMNS} FROM parsed WHERE defect IS NULL)"""

_GAPS_CTE = f"""{_TYPED_CTE},
gapped AS (
    SELECT *, epoch(ts)::BIGINT AS booking_timestamp,
           lag(booking_timestamp, 1, 0) OVER (PARTITION BY number ORDER BY ts, row_seq) AS previous_timestamp,
           booking_timestamp - previous_timestamp AS gap,
           floor(gap / 3600)::BIGINT AS booking_time_diff_hr, floor(gap / 60)::BIGINT AS booking_time_diff_min,
           count(*) OVER (PARTITION BY number, pick_lat, pick_lng) > 1 AS repeated
    FROM typed)"""

_VALIDATED_CTE = f"""{_GAPS_CTE},
judged AS (
    SELECT *, {is_outside_box("pick", COUNTRY)} OR {is_outside_box("drop", COUNTRY)} AS is_abroad,
           ({is_outside_box("pick", STATE)} OR {is_outside_box("drop", STATE)}) AND geodesic_distance > 500 AS is_suspect,
           CASE WHEN gap < 7200 AND repeated THEN 'rebooking'
                WHEN gap < 480 THEN 'retry'
                WHEN geodesic_distance <= 0.05 THEN 'short_trip'
                WHEN is_abroad THEN 'outside_country'
                WHEN is_suspect THEN 'suspect_long' END AS broken_rule
    FROM {with_trip_length("gapped")}),
verdicts AS (
    SELECT row_seq, parsed.ts, parsed.number, coalesce(defect, broken_rule) AS reason
    FROM parsed LEFT JOIN judged USING (row_seq))"""

BASIC_CLEANUP = f"WITH {_TYPED_CTE} SELECT *, {_CALENDAR_COLUMNS} FROM typed"

CLEAN_BOOKINGS = f"""WITH {_VALIDATED_CTE}
SELECT ts, number, {_COORDINATE_COLUMNS}, geodesic_distance, {_CALENDAR_COLUMNS},
       booking_timestamp, booking_time_diff_hr, booking_time_diff_min
FROM judged WHERE broken_rule IS NULL"""

RESUME_CLEANING = f"""WITH {_VALIDATED_CTE},
stages(stage_no, stage_name, applied) AS (VALUES
    (1, 'basic', []), (2, 'rebookings', ['rebooking']), (3, 'trips', ['rebooking', 'retry', 'short_trip']),
    (4, 'clean', ['rebooking', 'retry', 'short_trip', 'outside_country', 'suspect_long']))
SELECT stage_no, stage_name, count(row_seq) AS row_count, count(DISTINCT number) AS riders,
       min(ts) AS first_ts, max(ts) AS last_ts, stage_no <= 2 AS reused
FROM stages LEFT JOIN judged ON NOT list_contains(applied, coalesce(broken_rule, ''))
GROUP BY stage_no, stage_name"""

CLEAN_BY_TIME_FRAMES = f"""WITH RECURSIVE {_TYPED_CTE},
hours AS (
    SELECT number, pick_lat, pick_lng, min(ts) AS opens FROM typed GROUP BY ALL
    UNION ALL
    SELECT number, pick_lat, pick_lng, min(ts) FROM hours JOIN typed USING (number, pick_lat, pick_lng)
    WHERE ts >= opens + INTERVAL 3600 SECOND GROUP BY ALL),
firsts AS MATERIALIZED (
    SELECT typed.* FROM typed JOIN hours USING (number, pick_lat, pick_lng) WHERE ts = opens
    QUALIFY row_number() OVER (PARTITION BY number, pick_lat, pick_lng, opens ORDER BY row_seq) = 1),
frames AS (
    SELECT number, unnest(list_reduce(
        list([ts] ORDER BY ts),
        lambda opened, candidate: if(candidate[1] >= opened[-1] + INTERVAL 480 SECOND, opened || candidate, opened)
    )) AS opens
    FROM firsts GROUP BY number)
SELECT firsts.* FROM firsts ASOF JOIN frames ON firsts.number = frames.number AND ts >= opens
QUALIFY row_number() OVER (PARTITION BY firsts.number, opens ORDER BY ts DESC, row_seq DESC) = 1"""

REJECTED_BOOKINGS = (
    f"WITH {_VALIDATED_CTE} SELECT * FROM verdicts WHERE reason IS NOT NULL"
)

SORTED_BOOKING_EXPORT = f"""WITH {_TYPED_CTE}
SELECT row_number() OVER (ORDER BY number, ts, row_seq) AS sort_position, * FROM typed"""

PREVIEW_BOOKINGS = f"{SORTED_BOOKING_EXPORT} QUALIFY sort_position <= 50"

DUPLICATE_BOOKINGS = """
SELECT row_seq, ts, number, count(*) OVER booking AS copies, row_seq = max(row_seq) OVER booking AS is_last
FROM raw_bookings WINDOW booking AS (PARTITION BY ts, number) QUALIFY copies > 1"""

BOOKING_LOG_PROFILE = f"""WITH {_TYPED_CTE},
kept AS (SELECT * FROM parsed WHERE defect IS DISTINCT FROM 'duplicate'),
cells(name, absent, unreadable) AS (
    SELECT 'ts', coalesce(ts, '') = '', booked_at IS NULL FROM kept
    UNION ALL SELECT 'number', coalesce(number, '') = '', rider IS NULL FROM kept
    UNION ALL SELECT name, coalesce(isnan(degrees), true), coalesce(isnan(degrees), true)
              FROM kept UNPIVOT INCLUDE NULLS (degrees FOR name IN ({_COORDINATE_COLUMNS}))),
lines(column_name, parsed_type) AS (VALUES
    ('ts', 'timestamp_ntz'), ('number', 'bigint'), ('pick_lat', 'double'), ('pick_lng', 'double'),
    ('drop_lat', 'double'), ('drop_lng', 'double'), ('all', NULL))
SELECT column_name, parsed_type, count(*) FILTER (NOT absent) AS filled_as_read,
       count(*) FILTER (absent) AS missing_as_read, count(*) FILTER (unreadable) AS missing_parsed
FROM lines LEFT JOIN cells ON column_name IN (name, 'all') GROUP BY ALL"""

CLEANING_FUNNEL = f"""WITH {_VALIDATED_CTE},
steps(step_no, step_name) AS (VALUES
    (1, 'duplicate'), (2, 'bad_number'), (3, 'bad_time'), (4, 'bad_point'), (5, 'rebooking'), (6, 'retry'),
    (7, 'short_trip'), (8, 'outside_country'), (9, 'suspect_long'))
SELECT step_no, step_name, count(reason) AS removed,
       ((SELECT count(*) FROM raw_bookings) - sum(count(reason)) OVER (ORDER BY step_no))::BIGINT AS remaining
FROM steps LEFT JOIN verdicts ON reason = step_name GROUP BY step_no, step_name"""

BOOKING_GAPS = f"""WITH {_GAPS_CTE}
SELECT row_seq, number, ts, booking_timestamp, previous_timestamp, booking_time_diff_hr, booking_time_diff_min
FROM gapped"""

GAP_HISTOGRAM = f"""WITH {_GAPS_CTE}
SELECT 'minute' AS gap_unit, booking_time_diff_min AS gap_length, count(*) AS bookings FROM gapped GROUP BY ALL
UNION ALL SELECT 'hour', booking_time_diff_hr, count(*) FROM gapped GROUP BY ALL"""

SHORT_DISTANCE_HISTOGRAM = f"""WITH {_VALIDATED_CTE}
SELECT round(geodesic_distance * 1000)::INT AS distance_m, count(*) AS trips FROM judged
WHERE gap >= 480 AND NOT (gap < 7200 AND repeated) AND geodesic_distance <= 0.5 GROUP BY ALL"""

TRIP_DISTANCES = f"""WITH possible AS MATERIALIZED (SELECT * FROM raw_bookings WHERE {VALID_COORDINATES}),
measured AS (
    SELECT *, {great_circle_miles("pick_lat", "pick_lng", "drop_lat", "drop_lng")} AS haversine_miles
    FROM {with_trip_length("possible")})
SELECT row_seq, if(haversine_miles <= 12000, geodesic_distance, NULL) AS geodesic_distance, haversine_miles,
       haversine_miles > 12000 AS near_antipodal
FROM raw_bookings LEFT JOIN measured USING (row_seq)"""

RIDES_OUTSIDE_REGION = f"WITH {_TYPED_CTE} " + " UNION ALL ".join(
    f"""SELECT row_seq, '{name}' AS box_name, ts, number,
               {is_outside_box("pick", box)} AS pickup_outside, {is_outside_box("drop", box)} AS drop_outside
        FROM typed WHERE pickup_outside OR drop_outside"""
    for name, box in {"city": CITY, "state": STATE, "country": COUNTRY}.items()
)

GEOFENCE_AUDIT = f"WITH {_VALIDATED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS box_name, '{ride_end}' AS ride_end, count(*) AS rides, count(DISTINCT number) AS riders
        FROM judged WHERE coalesce(broken_rule, 'suspect_long') = 'suspect_long'
                      AND ({" OR ".join(is_outside_box(end, box) for end in ends)})"""
    for name, box in {"city": CITY, "state": STATE}.items()
    for ride_end, ends in {
        "pickup": ["pick"],
        "drop": ["drop"],
        "either": ["pick", "drop"],
    }.items()
)

RIDER_RULE_REPORT = f"""WITH {_VALIDATED_CTE}
SELECT number, count(*) AS attempts,
       count(*) FILTER (broken_rule = 'rebooking') AS rebookings,
       count(*) FILTER (broken_rule = 'retry') AS retries,
       count(*) FILTER (broken_rule = 'short_trip') AS short_trips,
       count(*) FILTER (broken_rule = 'outside_country') AS outside_country,
       count(*) FILTER (broken_rule = 'suspect_long') AS suspect_long,
       count(*) FILTER (broken_rule IS NULL) AS kept,
       count(DISTINCT ts::DATE) AS active_days
FROM judged GROUP BY number"""

DEMAND_INFLATION = f"""WITH {_VALIDATED_CTE}
SELECT pickup_cluster, hour(ts)::INT AS hour, count(*) AS attempts, count(*) FILTER (broken_rule IS NULL) AS requests,
       attempts / nullif(requests, 0) AS inflation
FROM (SELECT *, {zone_of("pick")} AS pickup_cluster FROM judged) GROUP BY 1, 2"""

THRESHOLD_SENSITIVITY = f"""WITH {_VALIDATED_CTE},
trials AS (
    SELECT *, unnest([50, 500]) AS short_trip_m
    FROM (SELECT *, unnest([4, 8]) AS retry_minutes FROM (SELECT unnest([60, 120]) AS rebooking_minutes)))
SELECT rebooking_minutes, retry_minutes, short_trip_m, count(row_seq) AS kept, count(DISTINCT number) AS riders
FROM trials LEFT JOIN judged
  ON NOT (gap < 60 * rebooking_minutes AND repeated OR gap < 60 * retry_minutes
          OR geodesic_distance <= short_trip_m / 1000 OR is_abroad OR is_suspect)
GROUP BY ALL"""

HEAVY_RIDERS = f"""
SELECT rider AS number, count(*) AS attempts FROM (SELECT {PARSED_RIDER} AS rider FROM raw_bookings)
WHERE rider IS NOT NULL GROUP BY rider QUALIFY attempts * 1000 >= sum(attempts) OVER ()"""
