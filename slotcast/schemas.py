"""Schemas of the tables that the jobs read and write. All timestamps are wall-clock times."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

PICKUP = ("pick_lat", "pick_lng")
DROP = ("drop_lat", "drop_lng")
COORDINATES = PICKUP + DROP

ZONE = "pickup_cluster"
ZONE_SLOT = (ZONE, "ts")

BOOKING_CALENDAR = ("hour", "mins", "day", "month", "year", "dayofweek")
SLOT_CALENDAR = ("mins", "hour", "day", "month", "dayofweek", "quarter")


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COORDINATE_FIELDS = dict.fromkeys(COORDINATES, DOUBLE)

# One log file record. ``number`` is the rider id; both it and ``ts`` remain strings until cleaning.
BOOKING_RECORD = schema_of(ts=TEXT, number=TEXT, **COORDINATE_FIELDS)

# The raw booking log; ``row_seq`` is unique and increases in arrival order.
RAW_BOOKINGS = schema_of(row_seq=LONG, ts=TEXT, number=TEXT, **COORDINATE_FIELDS)

TYPED_BOOKINGS = schema_of(row_seq=LONG, ts=TIME, number=LONG, **COORDINATE_FIELDS)

CLEAN_BOOKINGS = schema_of(
    ts=TIME,
    number=LONG,
    **COORDINATE_FIELDS,
    geodesic_distance=DOUBLE,
    **dict.fromkeys(BOOKING_CALENDAR, INT),
    booking_timestamp=LONG,
    booking_time_diff_hr=LONG,
    booking_time_diff_min=LONG,
)

# Columns required for zoning and forecasting. Present in typed, clean and live requests.
PICKUP_REQUESTS = schema_of(ts=TIME, number=LONG, pick_lat=DOUBLE, pick_lng=DOUBLE)

# Columns required for vehicle allocation. Present in typed and clean requests.
RIDES = schema_of(ts=TIME, **COORDINATE_FIELDS)

LIVE_REQUESTS = schema_of(
    received_at=TIME, ts=TIME, number=LONG, pick_lat=DOUBLE, pick_lng=DOUBLE
)

# Requests per zone and half-hour slot; ``ts`` is the start of the slot.
DEMAND = schema_of(pickup_cluster=LONG, ts=TIME, request_count=LONG)

# Demand before deduplication: if a zone and slot is duplicated, the row with the lowest ``row_seq`` is used.
DEMAND_LOADS = schema_of(row_seq=LONG, pickup_cluster=LONG, ts=TIME, request_count=LONG)

DEMAND_GRID = schema_of(
    ts=TIME,
    pickup_cluster=LONG,
    request_count=LONG,
    **dict.fromkeys(SLOT_CALENDAR, INT),
)

ISSUED_FORECASTS = schema_of(
    pickup_cluster=LONG,
    ts=TIME,
    model_name=TEXT,
    issued_at=TIME,
    predicted_count=DOUBLE,
)

ZONE_CENTRES = schema_of(pickup_cluster=LONG, lat=DOUBLE, lng=DOUBLE)

SERVICE_AREAS = schema_of(
    area_id=LONG,
    area_name=TEXT,
    min_lat=DOUBLE,
    max_lat=DOUBLE,
    min_lng=DOUBLE,
    max_lng=DOUBLE,
)

MODEL_NODES = schema_of(
    model_name=TEXT, tree_no=INT, node_no=INT, feature=TEXT, node_value=DOUBLE
)
