"""Reports on the demand history. All except ``grid_completeness`` take deduplicated demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    hour,
    lag,
    lit,
    map_from_entries,
    median,
    minute,
    month,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

from slotcast.functions.timeslots import is_train_day, slot_number
from slotcast.operators.features import LABEL, zone_time_window
from slotcast.schemas import ZONE, ZONE_SLOT


def grid_completeness(raw_demand: DataFrame) -> DataFrame:
    """Report each zone's present and missing slots, duplicate rows and longest gap over the table's time range."""
    expected_slots = raw_demand.agg(
        slot_number(F.max("ts")) - slot_number(F.min("ts")) + 1
    ).scalar()
    slot = slot_number("ts")
    return (
        raw_demand.groupBy(*ZONE_SLOT)
        .agg(count("*").alias("loads"))
        .withColumn(
            "hole", coalesce(slot - lag(slot).over(zone_time_window()) - 1, lit(0))
        )
        .groupBy(ZONE)
        .agg(
            count("*").alias("present_slots"),
            F.sum(col("loads") - 1).alias("repeated_rows"),
            F.max("hole").alias("longest_hole"),
        )
        .withColumn("expected_slots", expected_slots)
        .selectExpr(
            ZONE,
            "expected_slots",
            "present_slots",
            "expected_slots - present_slots AS missing_slots",
            "repeated_rows",
            "longest_hole",
            "present_slots = expected_slots AND repeated_rows = 0 AS is_complete",
        )
    )


def split_coverage(demand: DataFrame) -> DataFrame:
    """Report each zone's row count and mean demand in the train and test splits, and whether it is ``in_both``."""
    is_train = is_train_day()
    return (
        demand.groupBy(ZONE)
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            avg(when(is_train, col(LABEL))).alias("train_mean"),
            avg(when(~is_train, col(LABEL))).alias("test_mean"),
        )
        .withColumn("in_both", expr("train_rows > 0 AND test_rows > 0"))
    )


def weekly_profile(demand: DataFrame) -> DataFrame:
    """Report mean, median and maximum demand per zone and half hour of the week. Groups grow by one row a week."""
    time_of_week = [
        weekday("ts").alias("dayofweek"),
        hour("ts").alias("hour"),
        minute("ts").alias("mins"),
    ]
    return demand.groupBy(ZONE, *time_of_week).agg(
        count("*").alias("slots"),
        avg(LABEL).alias("mean_demand"),
        median(LABEL).alias("median_demand"),
        F.max(LABEL).alias("max_demand"),
    )


def monthly_trend(demand: DataFrame) -> DataFrame:
    """Report each zone's monthly ``requests``, share of total demand and month-over-month growth per slot."""
    monthly_demand = demand.groupBy(
        ZONE, trunc(to_date("ts"), "month").alias("month_start")
    ).agg(count("*").alias("slots"), F.sum(LABEL).alias("requests"))
    totals_by_month = (
        monthly_demand.groupBy("month_start")
        .agg(F.sum("requests").alias("requests"))
        .agg(map_from_entries(collect_list(struct("month_start", "requests"))))
        .scalar()
    )
    month_number = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy(ZONE).orderBy(month_number).rangeBetween(-1, -1)
    )
    requests_per_slot = col("requests") / col("slots")
    return monthly_demand.withColumns(
        {
            "demand_share": try_divide("requests", totals_by_month[col("month_start")]),
            "growth_factor": try_divide(
                requests_per_slot, F.max(requests_per_slot).over(previous_month_window)
            ),
        }
    )


def peak_slots(demand: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each zone's ``top_n`` slots by demand, ranked from 1. Ties go to the earlier slot."""
    rank_window = Window.partitionBy(ZONE).orderBy(desc(LABEL), "ts")
    ranked_df = demand.select(
        ZONE, row_number().over(rank_window).alias("peak_rank"), "ts", LABEL
    )
    return ranked_df.filter(col("peak_rank") <= top_n)
