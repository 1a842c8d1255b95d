"""Model features: calendar fields, lags and a rolling mean.

No feature leaks demand from the current slot, a future slot or another zone.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotcast.functions.timeslots import calendar_fields
from slotcast.schemas import DOUBLE, INT, LONG, TIME, ZONE, schema_of

LABEL = "request_count"
LAG_COUNT = 3
ROLLING_WINDOW = 3

CALENDAR_FIELDS = ("mins", "hour", "month", "quarter", "dayofweek")
LAGS = tuple(f"lag_{lag}" for lag in range(1, LAG_COUNT + 1))

# Ordered feature columns for each model type. The zone id is treated as a numeric feature.
FEATURE_SETS = {
    "calendar": (ZONE, *CALENDAR_FIELDS),
    "lags": (ZONE, *CALENDAR_FIELDS, *LAGS),
    "full": (ZONE, *CALENDAR_FIELDS, *LAGS, "rolling_mean"),
}

FEATURE_TABLE_SCHEMA = schema_of(
    ts=TIME,
    pickup_cluster=LONG,
    **dict.fromkeys(CALENDAR_FIELDS, INT),
    **dict.fromkeys((*LAGS, "rolling_mean", LABEL), DOUBLE),
)


def zone_time_window() -> WindowSpec:
    """Return a per-zone window ordered by time. The time range bounds partition size; see ``deduplicate_demand``."""
    return Window.partitionBy(ZONE).orderBy("ts")


def warm_up_rows(rolling_window: int) -> int:
    """Return the number of preceding rows needed to compute a slot's features."""
    return max(LAG_COUNT, rolling_window)


def with_features(demand: DataFrame, rolling_window: int = ROLLING_WINDOW) -> DataFrame:
    """Add all features to deduplicated demand. Lags skip missing slots and are null until a zone has enough rows."""
    count = col(LABEL).cast("double")
    lag_cols = [
        F.lag(count, lag).over(zone_time_window())
        for lag in range(1, warm_up_rows(rolling_window) + 1)
    ]
    rolling_mean = sum(lag_cols[1:rolling_window], lag_cols[0]) / rolling_window
    history_features = {**dict(zip(LAGS, lag_cols)), "rolling_mean": rolling_mean}
    return demand.withColumns(calendar_fields(CALENDAR_FIELDS) | history_features)


def has_all_features() -> Column:
    """Return whether a row from ``with_features`` has all its features populated."""
    return col(LAGS[-1]).isNotNull() & col("rolling_mean").isNotNull()


def build_complete_features(
    demand: DataFrame, rolling_window: int = ROLLING_WINDOW
) -> DataFrame:
    """Add features to deduplicated demand and drop rows with missing features."""
    return with_features(demand, rolling_window).filter(has_all_features())


def to_feature_table(df: DataFrame) -> DataFrame:
    """Project to the feature table schema: slot, features, label. Requires the lag and rolling mean columns."""
    features_df = df.withColumns(calendar_fields(CALENDAR_FIELDS))
    return features_df.select("ts", *FEATURE_SETS["full"], col(LABEL).cast("double"))
