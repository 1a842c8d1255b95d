"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from slotcast.operators.features import FEATURE_SETS
from slotcast.settings import BoundingBox

NUMERIC_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_TIME = """CASE
    WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND ts >= '0001'
    THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END"""

PARSED_RIDER = f"""CASE
    WHEN regexp_full_match(number, ' *{NUMERIC_PATTERN} *') AND try_cast(trim(number) AS DECIMAL(38, 18)) % 1 = 0
    THEN try_cast(try_cast(trim(number) AS DECIMAL(38, 18)) AS BIGINT) END"""

VALID_PICKUP = "coalesce(abs(pick_lat) <= 90 AND abs(pick_lng) <= 180, false)"
VALID_COORDINATES = f"({VALID_PICKUP} AND coalesce(abs(drop_lat) <= 90 AND abs(drop_lng) <= 180, false))"

SLOT_START = "time_bucket(INTERVAL 30 MINUTE, ts)"
SPLIT_NAME = "CASE WHEN day(ts) <= 23 THEN 'train' ELSE 'test' END"

SLOT_FIELDS = """minute(ts)::INT AS mins, hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
    (isodow(ts) - 1)::INT AS dayofweek, quarter(ts)::INT AS quarter"""

FEATURE_FIELDS = """minute(ts)::INT AS mins, hour(ts)::INT AS hour, month(ts)::INT AS month,
    quarter(ts)::INT AS quarter, (isodow(ts) - 1)::INT AS dayofweek"""

DEMAND_CTE = """demand AS (
    SELECT pickup_cluster, ts, request_count FROM zone_demand
    QUALIFY row_number() OVER (PARTITION BY pickup_cluster, ts ORDER BY row_seq) = 1)"""

_IS_RIGHT_BRANCH = "(leaf.node_no >> (up - 1)) % 2 = 1"
_FEATURE_RANGES = ", ".join(
    f"""max(if(test.feature = '{name}' AND {_IS_RIGHT_BRANCH}, test.node_value, '-inf')) AS from_{name},
        min(if(test.feature = '{name}' AND NOT {_IS_RIGHT_BRANCH}, test.node_value, 'inf')) AS to_{name}"""
    for name in FEATURE_SETS["full"]
)

# One row per tree leaf, with the feature bounds implied by its decision path.
LEAVES_CTE = f"""leaves AS MATERIALIZED (
    SELECT leaf.model_name, leaf.node_value AS leaf_value, {_FEATURE_RANGES}
    FROM (SELECT *, unnest(range(1, 31)) AS up FROM model_nodes WHERE feature = 'leaf') AS leaf
    LEFT JOIN model_nodes AS test
      ON test.model_name = leaf.model_name AND test.tree_no = leaf.tree_no AND test.node_no = leaf.node_no >> up
    GROUP BY leaf.model_name, leaf.tree_no, leaf.node_no, leaf.node_value)"""


def is_outside_box(prefix: str, box: BoundingBox) -> str:
    """Return a SQL predicate that is true when the ride's ``pick`` or ``drop`` point is outside the bounding box."""
    return f"""({prefix}_lat <= '{box.min_lat}'::DOUBLE OR {prefix}_lat >= '{box.max_lat}'::DOUBLE
             OR {prefix}_lng <= '{box.min_lng}'::DOUBLE OR {prefix}_lng >= '{box.max_lng}'::DOUBLE)"""


def zone_of(prefix: str, centres_table: str = "zone_centres") -> str:
    """Return a scalar subquery for the zone whose centre is nearest to the ride's ``pick`` or ``drop`` point."""
    return f"""(SELECT arg_min(centre.pickup_cluster,
                               (({prefix}_lat - centre.lat) ** 2 + ({prefix}_lng - centre.lng) ** 2, centre.pickup_cluster))
                FROM {centres_table} AS centre)"""


def great_circle_miles(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return a SQL expression for the great-circle (haversine) distance in miles."""
    return f"""2 * 6378137 * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lng2} - {lng1}) / 2) ** 2))) / 1609.34"""


def with_trip_length(rides_table: str) -> str:
    """Return a subquery that adds ``geodesic_distance`` using 15 Vincenty iterations. Requires valid coordinates."""
    return f"""(
    WITH RECURSIVE ends AS (
        SELECT DISTINCT pick_lat, pick_lng, drop_lat, drop_lng, 1 / 298.257223563::DOUBLE AS f FROM {rides_table}),
    walk AS (
        SELECT *, atan((1 - f) * tan(radians(pick_lat))) AS u1, atan((1 - f) * tan(radians(drop_lat))) AS u2,
               0 AS step, radians(drop_lng - pick_lng) AS w, 0::DOUBLE AS metres
        FROM ends
        UNION ALL
        SELECT pick_lat, pick_lng, drop_lat, drop_lng, f, u1, u2, step + 1,
               radians(drop_lng - pick_lng)
                   + (1 - c) * f * sa * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1))),
               6378137 * (1 - f) * (1 + k * k / 4) / (1 - k) * (s - b * sin(s) * (m + b / 4
                   * (cos(s) * (2 * m * m - 1) - b / 6 * m * (4 * sin(s) ** 2 - 3) * (4 * m * m - 3))))
        FROM (SELECT *, 1 - sa * sa AS ca, if(ca < 1e-14, 0, cos(s) - 2 * sin(u1) * sin(u2) / ca) AS m,
                     f / 16 * ca * (4 + f * (4 - 3 * ca)) AS c, sqrt(1 + ca * (1 / (1 - f) ** 2 - 1)) AS r,
                     (r - 1) / (r + 1) AS k, k * (1 - 3 * k * k / 8) AS b
              FROM (SELECT *, if(s = 0, 0, cos(u1) * cos(u2) * sin(w) / sin(s)) AS sa
                    FROM (SELECT *, atan2(
                              sqrt((cos(u2) * sin(w)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(w)) ** 2),
                              sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(w)) AS s
                          FROM walk WHERE step < 15))))
    SELECT ride.*, round(metres / 1609.344 * 1.60934, 2) AS geodesic_distance
    FROM {rides_table} AS ride JOIN walk USING (pick_lat, pick_lng, drop_lat, drop_lng) WHERE step = 15)"""


def lag_features_cte(rolling_window: int = 3) -> str:
    """Return the ``lagged`` CTE, which adds all features to ``demand`` and drops each zone's warm-up rows."""
    return f"""lagged AS (
        SELECT ts, pickup_cluster, {FEATURE_FIELDS},
               lag(request_count, 1) OVER series::DOUBLE AS lag_1,
               lag(request_count, 2) OVER series::DOUBLE AS lag_2,
               lag(request_count, 3) OVER series::DOUBLE AS lag_3,
               avg(request_count) OVER (series ROWS BETWEEN {rolling_window} PRECEDING AND 1 PRECEDING) AS rolling_mean,
               request_count
        FROM demand WINDOW series AS (PARTITION BY pickup_cluster ORDER BY ts)
        QUALIFY row_number() OVER series > {max(3, rolling_window)})"""


def prediction(model_name: str) -> str:
    """Return a scalar subquery that scores a feature row with a saved model. Requires ``LEAVES_CTE``."""
    leaf_filter = " AND ".join(
        f"{name} >= from_{name} AND {name} < to_{name}"
        for name in FEATURE_SETS[model_name]
    )
    return f"(SELECT sum(leaf_value) FROM leaves WHERE leaves.model_name = '{model_name}' AND {leaf_filter})"


def recursive_forecast_cte(horizon: int) -> str:
    """Return the CTEs that define ``rolled``, a recursive forecast of ``horizon`` steps.

    Requires ``LEAVES_CTE`` and ``origins(pickup_cluster, origin, lag_1, lag_2, lag_3)``.
    """
    return f"""steps AS (
        SELECT pickup_cluster, origin, origin - INTERVAL 30 MINUTE AS ts, 0 AS step_no, lag_2::DOUBLE AS lag_1,
               lag_3::DOUBLE AS lag_2, 0::DOUBLE AS lag_3, 0::DOUBLE AS rolling_mean, lag_1::DOUBLE AS request_count
        FROM origins
        UNION ALL
        SELECT pickup_cluster, origin, ts, step_no, lag_1, lag_2, lag_3, rolling_mean, {prediction("full")}
        FROM (SELECT *, {FEATURE_FIELDS}, (lag_1 + lag_2 + lag_3) / 3 AS rolling_mean
              FROM (SELECT pickup_cluster, origin, ts + INTERVAL 30 MINUTE AS ts, step_no + 1 AS step_no,
                           request_count AS lag_1, steps.lag_1 AS lag_2, steps.lag_2 AS lag_3
                    FROM steps WHERE step_no < {horizon}))),
    rolled AS (SELECT * FROM steps WHERE step_no > 0)"""
