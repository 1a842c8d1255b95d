"""DuckDB SQL batch queries that reproduce the final results of ``slotcast.queries.streams``."""

from slotcast.queries.shared_sql import (
    DEMAND_CTE,
    LEAVES_CTE,
    PARSED_RIDER,
    PARSED_TIME,
    VALID_COORDINATES,
    VALID_PICKUP,
    SLOT_START,
    recursive_forecast_cte,
    zone_of,
)

_VALID_REQUESTS_CTE = f"""used AS (
    SELECT {zone_of("pick")} AS pickup_cluster, {SLOT_START} AS ts, received_at FROM recent_requests
    WHERE ts IS NOT NULL AND number IS NOT NULL AND {VALID_PICKUP})"""

LATEST_COPIES = f"""
SELECT row_seq, ts, number, if(isnan(COLUMNS('^(pick|drop)_')), NULL, COLUMNS('^(pick|drop)_')),
       count(*) OVER booking AS copies
FROM raw_bookings WHERE {PARSED_TIME} IS NOT NULL AND {PARSED_RIDER} IS NOT NULL
WINDOW booking AS (PARTITION BY ts, number) QUALIFY row_seq = max(row_seq) OVER booking"""

BOOKING_BURSTS = f"""
WITH parsed AS (SELECT {PARSED_RIDER} AS rider, {PARSED_TIME} AS booked_at FROM raw_bookings WHERE {VALID_COORDINATES}),
marked AS (
    SELECT *, booked_at - lag(booked_at) OVER (PARTITION BY rider ORDER BY booked_at) >= INTERVAL 480 SECOND AS opens
    FROM parsed WHERE rider IS NOT NULL AND booked_at IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rider ORDER BY booked_at) AS burst FROM marked)
SELECT rider AS number, min(booked_at) AS first_ts, max(booked_at) AS last_ts, count(*) AS attempts
FROM numbered GROUP BY rider, burst"""

DEMAND_COUNTS = f"WITH {_VALID_REQUESTS_CTE} SELECT pickup_cluster, ts, count(*) AS request_count FROM used GROUP BY ALL"

CLOSED_SLOTS = f"""WITH {_VALID_REQUESTS_CTE}
SELECT pickup_cluster, ts, count(*) FILTER (received_at < ts + INTERVAL 40 MINUTE) AS published_count,
       count(*) FILTER (received_at >= ts + INTERVAL 40 MINUTE) AS late_count
FROM used GROUP BY ALL"""

ROLLING_FORECAST = f"""WITH RECURSIVE {LEAVES_CTE}, {_VALID_REQUESTS_CTE},
issues AS (
    SELECT pickup_cluster, TIMESTAMP '2021-03-26' + INTERVAL 30 MINUTE * unnest(range(1, 49)) AS origin
    FROM zone_centres),
origins AS (
    SELECT issues.*, count(*) FILTER (ts = origin - INTERVAL 30 MINUTE) AS lag_1,
           count(*) FILTER (ts = origin - INTERVAL 60 MINUTE) AS lag_2,
           count(*) FILTER (ts = origin - INTERVAL 90 MINUTE) AS lag_3
    FROM issues LEFT JOIN used ON used.pickup_cluster = issues.pickup_cluster AND received_at < origin GROUP BY ALL),
{recursive_forecast_cte(3)}
SELECT pickup_cluster, origin AS issued_at, ts, request_count AS predicted_count FROM rolled"""

FORECAST_ERRORS = f"""WITH {DEMAND_CTE}
SELECT model_name, pickup_cluster, ts, issued_at, max(predicted_count) AS predicted_count, request_count,
       abs(max(predicted_count) - request_count) AS abs_error
FROM issued_forecasts JOIN demand USING (pickup_cluster, ts) WHERE NOT isnan(predicted_count)
GROUP BY model_name, pickup_cluster, ts, issued_at, request_count"""
