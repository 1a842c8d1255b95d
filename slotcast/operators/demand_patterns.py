"""Time series analysis of demand per zone: seasonal decomposition, surge detection and drift.

All functions take deduplicated demand and leave missing slots unfilled. Each repartitions the history by zone once.
Its window and grouping keys all include the zone, so they only need to sort within those partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    dense_rank,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    weekday,
)

from slotcast.functions.timeslots import slot_number
from slotcast.operators.features import LABEL, zone_time_window
from slotcast.schemas import ZONE, ZONE_SLOT
from slotcast.settings import SLOTS_PER_DAY

SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY


def decompose(demand: DataFrame) -> DataFrame:
    """Decompose each count into a ``trend``, a ``daily_effect``, a ``weekly_effect`` and a ``remainder``.

    The trend is the zone's moving average from half a week before the slot (inclusive) to half a week after
    (exclusive). The daily effect is the mean detrended value at the same time of day. The weekly effect is the
    mean residual at the same time of week after subtracting both.
    """
    slot, count = col("slot"), col(LABEL)
    time_of_day_window = Window.partitionBy(ZONE, pmod(slot, SLOTS_PER_DAY))
    time_of_week_window = Window.partitionBy(ZONE, pmod(slot, SLOTS_PER_WEEK))
    detrended = count - col("trend")
    daily_residual = detrended - col("daily_effect")
    return (
        demand.repartition(ZONE)
        .withColumn("slot", slot_number("ts"))
        .withColumn("trend", _centred_week_sum(count) / _centred_week_sum(lit(1)))
        .withColumn("daily_effect", avg(detrended).over(time_of_day_window))
        .withColumn("weekly_effect", avg(daily_residual).over(time_of_week_window))
        .withColumn("remainder", daily_residual - col("weekly_effect"))
        .select(
            *ZONE_SLOT, LABEL, "trend", "daily_effect", "weekly_effect", "remainder"
        )
    )


def detect_surges(
    demand: DataFrame, factor: float = 2, margin: float = 5, lookback_weeks: int = 4
) -> DataFrame:
    """Return one row per run of consecutive surge slots in a zone. A missing slot ends a run.

    A slot's baseline is the mean of the available counts at the same time of week over the last ``lookback_weeks``.
    A surge slot has demand of at least ``factor`` times the baseline and at least ``margin`` above it. Slots without
    a baseline never qualify. Both sides are multiplied by the sample size to avoid rounding errors at the threshold.
    """
    slot = col("slot")
    total = col("earlier_requests")
    n_obs = col("earlier_slots")
    time_of_week_window = Window.partitionBy(ZONE, pmod(slot, SLOTS_PER_WEEK))
    lookback = time_of_week_window.orderBy(slot).rangeBetween(
        -lookback_weeks * SLOTS_PER_WEEK, -1
    )
    return (
        demand.repartition(ZONE)
        .withColumn("slot", slot_number("ts"))
        .withColumns(
            {
                "earlier_requests": F.sum(LABEL).over(lookback),
                "earlier_slots": F.count("*").over(lookback),
            }
        )
        .filter(
            (n_obs > 0)
            & (col(LABEL) * n_obs >= greatest(total * factor, total + n_obs * margin))
        )
        .withColumn("run", slot - row_number().over(zone_time_window()))
        .groupBy(ZONE, "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("slots"),
            F.sum(LABEL).alias("requests"),
            F.sum(total / n_obs).alias("usual_requests"),
            F.max(LABEL).alias("peak_count"),
        )
        .drop("run")
    )


def weekly_drift(demand: DataFrame) -> DataFrame:
    """Compare the demand distribution of each zone and non-empty week (from Monday) with all the zone's prior weeks.

    ``drift`` is the Kolmogorov-Smirnov distance between the two distributions, from 0 if they are identical to 1 if
    they do not overlap. Both ``drift`` and ``earlier_mean`` are null in a zone's first week.
    """
    week_window = Window.partitionBy(ZONE, "week_no").orderBy(LABEL)
    cumulative_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def empirical_cdf(weight_col: str) -> Column:
        return try_divide(
            F.sum(weight_col).over(cumulative_window),
            F.sum(weight_col).over(full_window),
        )

    def weighted_mean(weight_col: str) -> Column:
        return try_divide(
            F.sum(col(weight_col) * col(LABEL).cast("double")), F.sum(weight_col)
        )

    return (
        _weekly_histograms(demand)
        .withColumn(
            "gap", F.abs(empirical_cdf("week_slots") - empirical_cdf("earlier_slots"))
        )
        .groupBy(ZONE, "week_no")
        .agg(
            F.max("week_start").alias("week_start"),
            F.sum("week_slots").alias("week_slots"),
            weighted_mean("week_slots").alias("week_mean"),
            F.sum("earlier_slots").alias("earlier_slots"),
            weighted_mean("earlier_slots").alias("earlier_mean"),
            F.max("gap").alias("drift"),
        )
        .drop("week_no")
    )


def _centred_week_sum(value: Column) -> Column:
    """Sum over a centred week by subtracting running totals. A sliding frame would re-sum 336 rows for every row."""
    zone_window = Window.partitionBy(ZONE).orderBy("slot")
    half_week = SLOTS_PER_WEEK // 2
    sum_to_end = F.sum(value).over(
        zone_window.rangeBetween(Window.unboundedPreceding, half_week - 1)
    )
    sum_before_start = F.sum(value).over(
        zone_window.rangeBetween(Window.unboundedPreceding, -half_week - 1)
    )
    return sum_to_end - coalesce(sum_before_start, lit(0))


def _weekly_histograms(demand: DataFrame) -> DataFrame:
    """Count ``week_slots`` and ``earlier_slots`` per zone, ``week_no`` and demand value observed up to that week.

    A value is forward-filled through weeks where it does not occur, keeping the ``week_start`` of its last occurrence.
    Only weeks with data are numbered, so long gaps add no rows.
    """
    week_start = date_sub(col("ts").cast("date"), weekday("ts"))
    value_window = Window.partitionBy(ZONE, LABEL).orderBy("seen_in")
    fill_end_week = coalesce(lead("seen_in").over(value_window) - 1, col("last_week"))
    return (
        demand.repartition(ZONE)
        .groupBy(ZONE, week_start.alias("week_start"), LABEL)
        .agg(F.count("*").alias("slots"))
        .withColumn(
            "seen_in", dense_rank().over(Window.partitionBy(ZONE).orderBy("week_start"))
        )
        .withColumn("last_week", F.max("seen_in").over(Window.partitionBy(ZONE)))
        .withColumns(
            {
                "slots_so_far": F.sum("slots").over(value_window),
                "last_carried": fill_end_week,
            }
        )
        .withColumn("week_no", explode(sequence("seen_in", "last_carried")))
        .withColumn("week_slots", expr("if(week_no = seen_in, slots, 0)"))
        .withColumn("earlier_slots", expr("slots_so_far - week_slots"))
    )
