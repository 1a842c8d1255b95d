"""DuckDB SQL equivalents of the queries in ``slotcast.queries.forecasts`` that use the saved models."""

from slotcast.queries.shared_sql import (
    DEMAND_CTE,
    FEATURE_FIELDS,
    LEAVES_CTE,
    VALID_PICKUP,
    SLOT_FIELDS,
    SLOT_START,
    SPLIT_NAME,
    lag_features_cte,
    prediction,
    recursive_forecast_cte,
    zone_of,
)

_ERROR_METRICS = (
    "count(*) AS forecasts, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae"
)

_MIDNIGHT_ORIGINS_CTE = """origins AS (
    SELECT pickup_cluster, TIMESTAMP '2021-03-27' AS origin,
           sum(if(ts = '2021-03-26 23:30', request_count, 0)) AS lag_1,
           sum(if(ts = '2021-03-26 23:00', request_count, 0)) AS lag_2,
           sum(if(ts = '2021-03-26 22:30', request_count, 0)) AS lag_3,
           count(*) FILTER (ts BETWEEN '2021-03-26 22:30' AND '2021-03-26 23:30') AS known_slots
    FROM demand GROUP BY pickup_cluster)"""

_ALL_ZONES = "(SELECT pickup_cluster FROM zone_demand UNION SELECT pickup_cluster FROM zone_centres)"

FORECAST_DEMAND = f"""WITH RECURSIVE {LEAVES_CTE},
demand AS (
    SELECT pickup_cluster, {SLOT_START} AS ts, count(number) AS request_count
    FROM (SELECT *, {zone_of("pick")} AS pickup_cluster FROM recent_requests WHERE ts IS NOT NULL AND {VALID_PICKUP})
    GROUP BY ALL),
{_MIDNIGHT_ORIGINS_CTE}, {recursive_forecast_cte(3)},
dated AS (SELECT ts, pickup_cluster, {SLOT_FIELDS}, lag_1, lag_2, lag_3, rolling_mean, request_count FROM rolled)
SELECT 'full' AS model_name, * FROM dated
UNION ALL
SELECT 'calendar', * REPLACE (NULL AS lag_1, NULL AS lag_2, NULL AS lag_3, NULL AS rolling_mean,
                              {prediction("calendar")} AS request_count)
FROM dated"""

FORECAST_CALENDAR_WEEK = f"""WITH {LEAVES_CTE},
spine AS (
    SELECT unnest(range(TIMESTAMP '2021-03-27', TIMESTAMP '2021-04-03', INTERVAL 30 MINUTE)) AS ts, pickup_cluster
    FROM {_ALL_ZONES})
SELECT ts, pickup_cluster, {prediction("calendar")} AS request_count, * EXCLUDE (ts, pickup_cluster)
FROM (SELECT *, {SLOT_FIELDS} FROM spine)"""

FORECAST_RECURSIVE_DAY = f"""WITH RECURSIVE {LEAVES_CTE}, {DEMAND_CTE}, {_MIDNIGHT_ORIGINS_CTE}, {recursive_forecast_cte(48)}
SELECT * EXCLUDE (origin) FROM rolled"""

FORECAST_WITH_FALLBACK = f"""WITH RECURSIVE {LEAVES_CTE}, {DEMAND_CTE}, {_MIDNIGHT_ORIGINS_CTE}, {recursive_forecast_cte(3)},
spine AS (
    SELECT pickup_cluster, TIMESTAMP '2021-03-27' + INTERVAL 30 MINUTE * unnest([0, 1, 2]) AS ts FROM {_ALL_ZONES})
SELECT pickup_cluster, ts, if(known_slots = 3, 'full', 'calendar') AS model_name,
       if(known_slots = 3, rolled.request_count, {prediction("calendar")}) AS request_count
FROM (SELECT *, {FEATURE_FIELDS} FROM spine)
LEFT JOIN origins USING (pickup_cluster) LEFT JOIN rolled USING (pickup_cluster, ts)"""

FLEET_ALLOCATION = f"""WITH {LEAVES_CTE},
rides AS MATERIALIZED (
    SELECT {SLOT_START} AS slot, {zone_of("pick")} AS pick_zone, {zone_of("drop")} AS drop_zone FROM ride_requests),
freed AS (
    SELECT drop_zone AS pickup_cluster, slot + INTERVAL 30 MINUTE AS ts, count(*) AS vehicles FROM rides GROUP BY ALL),
recent AS (
    SELECT pick_zone AS pickup_cluster, slot + INTERVAL 30 MINUTE * back AS ts, count(*) FILTER (back = 1) AS back_1,
           count(*) FILTER (back = 2) AS back_2, count(*) FILTER (back = 3) AS back_3
    FROM (SELECT *, unnest([1, 2, 3]) AS back FROM rides) GROUP BY ALL),
states AS (
    SELECT pickup_cluster, ts, {FEATURE_FIELDS}, coalesce(vehicles, 0) AS free_vehicles,
           coalesce(back_1, 0) AS lag_1, coalesce(back_2, 0) AS lag_2, coalesce(back_3, 0) AS lag_3,
           (lag_1 + lag_2 + lag_3) / 3 AS rolling_mean
    FROM (SELECT pickup_cluster, ts FROM zone_centres, (SELECT DISTINCT ts FROM freed))
    LEFT JOIN freed USING (pickup_cluster, ts) LEFT JOIN recent USING (pickup_cluster, ts)),
expected AS (
    SELECT pickup_cluster, ts, greatest({prediction("full")}, 0) AS expected_demand, free_vehicles FROM states),
shares AS (
    SELECT *, fleet * units // all_units AS rounded_down, fleet * units % all_units AS remainder
    FROM (SELECT *, (expected_demand * 2 ** 70)::HUGEINT AS units, sum(free_vehicles) OVER slot AS fleet,
                 nullif(sum(units) OVER slot, 0) AS all_units
          FROM expected WINDOW slot AS (PARTITION BY ts))),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY remainder DESC, pickup_cluster)
              <= fleet - sum(rounded_down) OVER (PARTITION BY ts) AS gets_one_more
    FROM shares)
SELECT pickup_cluster, ts, expected_demand, free_vehicles,
       coalesce(rounded_down + gets_one_more::INT, free_vehicles)::BIGINT AS target_vehicles,
       target_vehicles - free_vehicles AS shortfall
FROM ranked WHERE free_vehicles > 0 OR target_vehicles > 0"""

FORECAST_AT_POINTS = f"""WITH {LEAVES_CTE},
arrivals AS (
    SELECT row_seq, {zone_of("drop")} AS pickup_cluster, {SLOT_START} + INTERVAL 30 MINUTE AS ts FROM ride_requests)
SELECT row_seq, pickup_cluster AS drop_cluster, ts AS next_slot, {prediction("calendar")} AS expected_demand
FROM (SELECT *, {FEATURE_FIELDS} FROM arrivals)"""

SCORE_HISTORY = f"""WITH {LEAVES_CTE}, {DEMAND_CTE}, {lag_features_cte()}
SELECT pickup_cluster, ts, request_count,
       {prediction("calendar")} AS calendar_prediction, {prediction("full")} AS full_prediction
FROM lagged"""

SAVED_MODEL_METRICS = f"""
SELECT model_name, {SPLIT_NAME} AS split_name, count(*) AS row_count,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - sum(miss * miss) / nullif(count(*) * var_pop(request_count), 0) AS r2
FROM (SELECT *, unnest(['calendar', 'full']) AS model_name,
             unnest([calendar_prediction, full_prediction]) - request_count AS miss
      FROM ({SCORE_HISTORY}))
GROUP BY ALL"""

FORECAST_BACKTEST = f"""WITH RECURSIVE {LEAVES_CTE}, {DEMAND_CTE}, {lag_features_cte()},
origins AS (SELECT pickup_cluster, ts AS origin, lag_1, lag_2, lag_3 FROM lagged WHERE day(ts) > 23), {recursive_forecast_cte(3)}
SELECT pickup_cluster, step_no, {_ERROR_METRICS}
FROM (SELECT pickup_cluster, step_no, rolled.request_count - demand.request_count AS miss
      FROM rolled JOIN demand USING (pickup_cluster, ts))
GROUP BY ALL"""

BASELINE_ERRORS = f"""WITH {DEMAND_CTE},
wanted AS (
    SELECT pickup_cluster, request_count AS actual,
           unnest(['previous_slot', 'previous_day', 'previous_week']) AS baseline,
           ts - unnest([INTERVAL 30 MINUTE, INTERVAL 1 DAY, INTERVAL 7 DAY]) AS ts
    FROM demand WHERE day(ts) > 23)
SELECT pickup_cluster, baseline, {_ERROR_METRICS}
FROM (SELECT *, (request_count - actual)::DOUBLE AS miss FROM wanted JOIN demand USING (pickup_cluster, ts))
GROUP BY ALL"""

FORECAST_INTERVALS = f"""WITH {LEAVES_CTE}, {DEMAND_CTE}, {lag_features_cte()},
scored AS (SELECT pickup_cluster, ts, request_count, {prediction("full")} AS prediction FROM lagged),
spread AS (
    SELECT pickup_cluster, list_sort(list(request_count - prediction)) AS residuals, count(*) AS n
    FROM scored WHERE day(ts) <= 23 GROUP BY ALL)
SELECT scored.*, prediction + residuals[(n + 19) // 20] AS lower_bound,
       prediction + residuals[(19 * n + 19) // 20] AS upper_bound,
       request_count BETWEEN lower_bound AND upper_bound AS covered
FROM scored LEFT JOIN spread USING (pickup_cluster) WHERE day(ts) > 23"""

ISSUED_FORECAST_ACCURACY = f"""WITH {DEMAND_CTE},
latest AS (
    SELECT * FROM issued_forecasts WHERE NOT isnan(predicted_count) AND issued_at <= ts
    QUALIFY row_number() OVER (
        PARTITION BY model_name, pickup_cluster, ts ORDER BY issued_at DESC, predicted_count DESC) = 1)
SELECT model_name, pickup_cluster, ts::DATE AS slot_date, count(*) AS forecasts,
       avg(predicted_count) AS mean_predicted, avg(request_count) AS mean_actual,
       sqrt(avg((predicted_count - request_count) ** 2)) AS rmse, avg(abs(predicted_count - request_count)) AS mae
FROM latest JOIN demand USING (pickup_cluster, ts) GROUP BY ALL"""
