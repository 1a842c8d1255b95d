"""Sessionization of each rider's booking attempts into bursts, split by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit

from slotcast.functions.timeslots import epoch_seconds
from slotcast.schemas import LONG, TIME, schema_of

BURST_SCHEMA = schema_of(number=LONG, first_ts=TIME, last_ts=TIME, attempts=LONG)


def to_single_attempt_bursts(bookings: DataFrame) -> DataFrame:
    """Convert each typed booking to a burst with a single attempt."""
    return bookings.selectExpr(
        "number", "ts AS first_ts", "ts AS last_ts", "1L AS attempts"
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a rider's bursts that overlap or are less than ``gap_seconds`` apart.

    Bursts that start in the same time bucket of width ``gap_seconds`` always merge, so they are
    pre-aggregated. The window therefore processes at most one row per bucket (180 a day for an
    eight-minute gap), regardless of how many attempts an account makes.
    """
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("attempts").alias("attempts"),
    ]
    rider_window = Window.partitionBy("number").orderBy("stretch")
    previous_end = F.max("last_ts").over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = coalesce(
        epoch_seconds("first_ts") - epoch_seconds(previous_end) >= gap_seconds,
        lit(True),
    )
    return (
        bursts.groupBy(
            "number", floor(epoch_seconds("first_ts") / gap_seconds).alias("stretch")
        )
        .agg(*aggregates)
        .withColumn("opens_burst", is_new_burst.cast("int"))
        .withColumn(
            "burst_no",
            F.sum("opens_burst").over(
                rider_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("number", "burst_no")
        .agg(*aggregates)
        .drop("burst_no")
    )
