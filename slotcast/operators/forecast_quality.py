"""Forecast evaluation: historical scoring, backtests, naive baselines, prediction intervals and monitoring.

All ``demand`` arguments must be deduplicated to one row per zone and slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    element_at,
    row_number,
    struct,
    to_date,
    when,
)

from slotcast.functions.metrics import error_summary, mae, r2, rmse
from slotcast.functions.parsing import nan_to_null
from slotcast.functions.timeslots import is_train_day, slot_number, split_name
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.operators.features import LABEL, build_complete_features, zone_time_window
from slotcast.operators.forecasts import HORIZON, get_lag_columns, forecast_from_origins
from slotcast.schemas import ZONE, ZONE_SLOT
from slotcast.settings import SLOTS_PER_DAY

# Lag of each naive baseline, in slots.
BASELINES = {
    "previous_slot": 1,
    "previous_day": SLOTS_PER_DAY,
    "previous_week": 7 * SLOTS_PER_DAY,
}


def with_predictions(features: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Return the zone, slot and actual count of each feature row, plus a ``<name>_prediction`` column per model."""
    predictions = [
        model.prediction().alias(f"{model.name}_prediction") for model in models
    ]
    return features.select(*ZONE_SLOT, LABEL, *predictions)


def score_history(
    demand: DataFrame, calendar_model: TreeEnsemble, lag_model: TreeEnsemble
) -> DataFrame:
    """Return both models' one-step predictions for every slot after a zone's warm-up, using actual lags."""
    return with_predictions(
        build_complete_features(demand, lag_model.rolling_window),
        [calendar_model, lag_model],
    )


def model_metrics(scored: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mae`` and ``r2`` per model and split from scored history."""
    predictions = [
        col(name).alias(name.removesuffix("_prediction"))
        for name in scored.columns
        if name.endswith("_prediction")
    ]
    error = col("prediction") - col(LABEL)
    return (
        scored.unpivot(
            [split_name().alias("split_name"), LABEL],
            predictions,
            "model_name",
            "prediction",
        )
        .groupBy("model_name", "split_name")
        .agg(
            count("*").alias("row_count"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            r2(error, col(LABEL)).alias("r2"),
        )
    )


def backtest(demand: DataFrame, model: TreeEnsemble, steps: int = HORIZON) -> DataFrame:
    """Compute recursive forecast errors per zone and ``step_no``, using every test-day slot as a forecast origin."""
    lag_cols = get_lag_columns(model)
    origins = demand.select(
        *ZONE_SLOT,
        *(
            F.lag(LABEL, lag).over(zone_time_window()).alias(name)
            for lag, name in enumerate(lag_cols, start=1)
        ),
        array(*(_demand_at_offset(offset) for offset in range(steps))).alias("actuals"),
    ).filter(col(lag_cols[-1]).isNotNull() & ~is_train_day())
    error = col(LABEL) - element_at("actuals", col("step_no"))
    errors = (
        forecast_from_origins(origins, model, steps)
        .groupBy(ZONE, "step_no")
        .agg(*error_summary(error))
    )
    return errors.filter("forecasts > 0")


def baseline_errors(demand: DataFrame) -> DataFrame:
    """Compute test-day errors per zone for each naive baseline, skipping slots whose lagged demand is missing."""
    naive_forecasts = demand.withColumns(
        {name: _demand_at_offset(-lag) for name, lag in BASELINES.items()}
    )
    return (
        naive_forecasts.filter(~is_train_day())
        .unpivot([ZONE, LABEL], list(BASELINES), "baseline", "guess")
        .filter("guess IS NOT NULL")
        .groupBy(ZONE, "baseline")
        .agg(*error_summary((col("guess") - col(LABEL)).cast("double")))
    )


def prediction_intervals(
    demand: DataFrame, model: TreeEnsemble, tail_denominator: int = 20
) -> DataFrame:
    """Compute an interval for each one-step test-day prediction from the zone's training residuals.

    Each tail holds ``1 / tail_denominator`` of the residuals, so the default gives a 90% interval.
    """
    scored = (
        build_complete_features(demand, model.rolling_window)
        .select(*ZONE_SLOT, LABEL, model.prediction().alias("prediction"))
        .withColumn("residual", when(is_train_day(), col(LABEL) - col("prediction")))
    )
    rank_window = Window.partitionBy(ZONE).orderBy(asc_nulls_last("residual"))
    zone_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = scored.withColumns(
        {
            "rank": row_number().over(rank_window),
            "known": count("residual").over(zone_window),
        }
    )

    def compute_bound(quantile_index: int) -> Column:
        is_quantile = col("rank") == ceil(
            col("known") * quantile_index / tail_denominator
        )
        return col("prediction") + F.max(when(is_quantile, col("residual"))).over(
            zone_window
        )

    return (
        ranked.withColumns(
            {
                "lower_bound": compute_bound(1),
                "upper_bound": compute_bound(tail_denominator - 1),
            }
        )
        .drop("residual", "rank", "known")
        .filter(~is_train_day())
        .withColumn(
            "covered", col(LABEL).between(col("lower_bound"), col("upper_bound"))
        )
    )


def has_prediction() -> Column:
    """Return whether ``predicted_count`` is neither null nor NaN."""
    return nan_to_null("predicted_count").isNotNull()


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued ``predicted_count`` per model, zone and slot, taking the largest on ties."""
    latest = F.max(struct("issued_at", "predicted_count"))["predicted_count"]
    return (
        forecasts.filter(has_prediction())
        .groupBy("model_name", *ZONE_SLOT)
        .agg(latest.alias("predicted_count"))
    )


def evaluate_issued_forecasts(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Compare the latest forecasts issued by each slot's start with actual demand, per model, zone and day."""
    error = col("predicted_count") - col(LABEL)
    return (
        get_latest_forecasts(forecasts.filter("issued_at <= ts"))
        .join(demand, list(ZONE_SLOT))
        .groupBy("model_name", ZONE, to_date("ts").alias("slot_date"))
        .agg(
            count("*").alias("forecasts"),
            avg("predicted_count").alias("mean_predicted"),
            avg(LABEL).alias("mean_actual"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )
    )


def _demand_at_offset(offset: int) -> Column:
    """Return the zone's demand exactly ``offset`` slots later, or null. Uses a range window to avoid a self-join."""
    time_window = Window.partitionBy(ZONE).orderBy(slot_number("ts"))
    return F.max(LABEL).over(time_window.rangeBetween(offset, offset))
