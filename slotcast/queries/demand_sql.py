"""DuckDB SQL equivalents of the queries in ``slotcast.queries.demand``."""

from slotcast.queries.shared_sql import (
    DEMAND_CTE,
    VALID_PICKUP,
    SLOT_START,
    SPLIT_NAME,
    lag_features_cte,
    great_circle_miles,
    zone_of,
)

GRID_COMPLETENESS = """
WITH steps AS (
    SELECT *, date_diff('minute', lag(ts) OVER (PARTITION BY pickup_cluster ORDER BY ts), ts) // 30 AS step,
           date_diff('minute', min(ts) OVER (), max(ts) OVER ()) // 30 + 1 AS expected_slots
    FROM zone_demand)
SELECT pickup_cluster, expected_slots, count(DISTINCT ts) AS present_slots,
       expected_slots - present_slots AS missing_slots, count(*) - present_slots AS repeated_rows,
       greatest(max(step) - 1, 0) AS longest_hole, missing_slots + repeated_rows = 0 AS is_complete
FROM steps GROUP BY pickup_cluster, expected_slots"""

REPAIR_DEMAND_GRID = f"""WITH {DEMAND_CTE},
spine AS (
    SELECT pickup_cluster, unnest((SELECT generate_series(min(ts), max(ts), INTERVAL 30 MINUTE) FROM demand)) AS ts
    FROM (SELECT DISTINCT pickup_cluster FROM demand))
SELECT pickup_cluster, ts, coalesce(demand.request_count, 0) AS request_count,
       demand.request_count IS NULL AS was_missing
FROM spine LEFT JOIN demand USING (pickup_cluster, ts)"""

LAG_FEATURES = f"WITH {DEMAND_CTE}, {lag_features_cte()} SELECT * REPLACE (request_count::DOUBLE AS request_count) FROM lagged"

TRAINING_SETS = f"""WITH {DEMAND_CTE}, {lag_features_cte(6)}
SELECT * REPLACE (request_count::DOUBLE AS request_count), {SPLIT_NAME} AS split_name FROM lagged"""

MERGE_RECENT_DEMAND = f"""WITH {DEMAND_CTE},
used AS (
    SELECT {zone_of("pick")} AS pickup_cluster, {SLOT_START} AS ts, number
    FROM recent_requests WHERE {VALID_PICKUP}),
spine AS (
    SELECT pickup_cluster, unnest(range(TIMESTAMP '2021-03-26', TIMESTAMP '2021-03-27', INTERVAL 30 MINUTE)) AS ts
    FROM zone_centres),
fresh AS (
    SELECT pickup_cluster, ts, count(number) AS counted
    FROM spine LEFT JOIN used USING (pickup_cluster, ts) GROUP BY ALL)
SELECT pickup_cluster, ts, coalesce(counted, demand.request_count) AS request_count,
       CASE WHEN demand.request_count IS NULL THEN 'inserted'
            WHEN demand.request_count != counted THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM demand FULL JOIN fresh USING (pickup_cluster, ts)"""

APPLY_PREDICTIONS = f"""WITH {DEMAND_CTE},
future AS (
    SELECT pickup_cluster, TIMESTAMP '2021-03-27' + INTERVAL 30 MINUTE * unnest([0, 1, 2]) AS ts
    FROM (SELECT DISTINCT pickup_cluster FROM demand)),
latest AS (
    SELECT * FROM issued_forecasts WHERE model_name = 'full' AND NOT isnan(predicted_count)
    QUALIFY row_number() OVER (PARTITION BY pickup_cluster, ts ORDER BY issued_at DESC, predicted_count DESC) = 1)
SELECT pickup_cluster, ts, request_count::DOUBLE AS request_count, 'actual' AS value_source
FROM demand WHERE ts < TIMESTAMP '2021-03-27'
UNION ALL
SELECT pickup_cluster, ts, coalesce(predicted_count, 0), if(predicted_count IS NULL, 'pending', 'forecast')
FROM future LEFT JOIN latest USING (pickup_cluster, ts)"""

SPLIT_COVERAGE = f"""WITH {DEMAND_CTE}
SELECT pickup_cluster, count(*) FILTER (day(ts) <= 23) AS train_rows, count(*) FILTER (day(ts) > 23) AS test_rows,
       avg(request_count) FILTER (day(ts) <= 23) AS train_mean, avg(request_count) FILTER (day(ts) > 23) AS test_mean,
       train_rows > 0 AND test_rows > 0 AS in_both
FROM demand GROUP BY pickup_cluster"""

WEEKLY_DEMAND_PROFILE = f"""WITH {DEMAND_CTE}
SELECT pickup_cluster, (isodow(ts) - 1)::INT AS dayofweek, hour(ts)::INT AS hour, minute(ts)::INT AS mins,
       count(*) AS slots, avg(request_count) AS mean_demand, median(request_count) AS median_demand,
       max(request_count) AS max_demand
FROM demand GROUP BY ALL"""

MONTHLY_DEMAND_TREND = f"""WITH {DEMAND_CTE},
monthly AS (
    SELECT pickup_cluster, date_trunc('month', ts)::DATE AS month_start, count(*) AS slots,
           sum(request_count)::BIGINT AS requests
    FROM demand GROUP BY ALL)
SELECT later.*, later.requests / nullif(sum(later.requests) OVER (PARTITION BY later.month_start), 0) AS demand_share,
       (later.requests / later.slots) / (nullif(earlier.requests, 0) / earlier.slots) AS growth_factor
FROM monthly AS later LEFT JOIN monthly AS earlier
  ON earlier.pickup_cluster = later.pickup_cluster AND earlier.month_start + INTERVAL 1 MONTH = later.month_start"""

PEAK_SLOTS = f"""WITH {DEMAND_CTE}
SELECT pickup_cluster,
       row_number() OVER (PARTITION BY pickup_cluster ORDER BY request_count DESC, ts)::INT AS peak_rank,
       ts, request_count
FROM demand QUALIFY peak_rank <= 10"""

DEMAND_DECOMPOSITION = f"""WITH {DEMAND_CTE},
levelled AS (
    SELECT *, avg(request_count) OVER (
        PARTITION BY pickup_cluster ORDER BY ts
        RANGE BETWEEN INTERVAL 84 HOUR PRECEDING AND INTERVAL '83 hours 59 minutes' FOLLOWING) AS trend
    FROM demand),
daily AS (
    SELECT *, avg(request_count - trend) OVER (PARTITION BY pickup_cluster, ts::TIME) AS daily_effect FROM levelled),
weekly AS (
    SELECT *, avg(request_count - trend - daily_effect)
                  OVER (PARTITION BY pickup_cluster, isodow(ts), ts::TIME) AS weekly_effect
    FROM daily)
SELECT *, request_count - trend - daily_effect - weekly_effect AS remainder FROM weekly"""

DEMAND_SURGES = f"""WITH {DEMAND_CTE},
high AS (
    SELECT later.pickup_cluster, later.ts, later.request_count, avg(earlier.request_count) AS usual
    FROM (SELECT *, ts - INTERVAL 1 DAY * unnest([7, 14, 21, 28]) AS earlier_ts FROM demand) AS later
    JOIN demand AS earlier ON earlier.pickup_cluster = later.pickup_cluster AND earlier.ts = earlier_ts
    GROUP BY 1, 2, 3 HAVING later.request_count >= greatest(2 * usual, usual + 5)),
marked AS (
    SELECT *, lag(ts) OVER (PARTITION BY pickup_cluster ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 30 MINUTE AS opens
    FROM high)
SELECT pickup_cluster, first_ts, max(ts) AS last_ts, count(*) AS slots, sum(request_count)::BIGINT AS requests,
       sum(usual) AS usual_requests, max(request_count) AS peak_count
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY pickup_cluster ORDER BY ts) AS first_ts FROM marked)
GROUP BY ALL"""

DEMAND_DRIFT = f"""WITH {DEMAND_CTE},
dated AS (SELECT *, date_trunc('week', ts)::DATE AS own_week FROM demand),
counted AS (
    SELECT pickup_cluster, week_start, request_count,
           count(*) FILTER (own_week = week_start) AS within, count(*) FILTER (own_week < week_start) AS earlier
    FROM (SELECT DISTINCT pickup_cluster, own_week AS week_start FROM dated) JOIN dated USING (pickup_cluster)
    GROUP BY ALL),
gaps AS (
    SELECT *, sum(within) OVER up_to / sum(within) OVER whole
              - sum(earlier) OVER up_to / nullif(sum(earlier) OVER whole, 0) AS gap
    FROM counted WINDOW whole AS (PARTITION BY pickup_cluster, week_start),
                        up_to AS (PARTITION BY pickup_cluster, week_start ORDER BY request_count))
SELECT pickup_cluster, week_start,
       sum(within)::BIGINT AS week_slots, sum(within * request_count) / week_slots AS week_mean,
       sum(earlier)::BIGINT AS earlier_slots, sum(earlier * request_count) / nullif(earlier_slots, 0) AS earlier_mean,
       max(abs(gap)) AS drift
FROM gaps GROUP BY pickup_cluster, week_start"""

DEMAND_ACF = f"""WITH {DEMAND_CTE},
centred AS (
    SELECT pickup_cluster, row_number() OVER (PARTITION BY pickup_cluster ORDER BY ts) AS place,
           request_count - avg(request_count) OVER () AS z
    FROM demand WHERE day(ts) <= 23),
products AS (
    SELECT lag_no, later.z * earlier.z AS product
    FROM (SELECT *, unnest(range(11)) AS lag_no FROM centred) AS later
    JOIN centred AS earlier ON earlier.pickup_cluster = later.pickup_cluster AND earlier.place = later.place - lag_no)
SELECT lag_no::INT AS lag_no, count(product) AS pairs,
       coalesce(sum(product), 0) / (SELECT nullif(sum(z * z), 0) FROM centred) AS acf
FROM range(11) AS lags(lag_no) LEFT JOIN products USING (lag_no) GROUP BY lag_no"""

ZONE_DEMAND_CORRELATION = f"""WITH {DEMAND_CTE},
mapped AS (SELECT * FROM demand JOIN zone_centres USING (pickup_cluster))
SELECT a.pickup_cluster AS cluster_a, b.pickup_cluster AS cluster_b, count(*) AS common_slots,
       CASE WHEN count(DISTINCT a.request_count) > 1 AND count(DISTINCT b.request_count) > 1
            THEN corr(a.request_count, b.request_count) END AS correlation,
       any_value({great_circle_miles("a.lat", "a.lng", "b.lat", "b.lng")}) AS miles
FROM mapped AS a JOIN mapped AS b ON a.ts = b.ts AND a.pickup_cluster < b.pickup_cluster GROUP BY 1, 2"""
