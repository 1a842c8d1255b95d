"""Queries for forecasting with the saved models and evaluating forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import forecast_quality, forecasts
from slotcast.operators.grid import deduplicate_demand, get_distinct_zones
from slotcast.plans import forecasting
from slotcast.plans.end_to_end import run_forecast_pipeline
from slotcast.queries.standard import (
    NEXT_SLOTS,
    QUICK_BOOSTING,
    SERVICE_YEAR,
    BoostingByFeatureSet,
    Tables,
)
from slotcast.settings import SLOTS_PER_DAY, Period
from slotcast.sources.storage import create_scratch_dir

NEXT_DAY = SERVICE_YEAR.following(SLOTS_PER_DAY)
NEXT_WEEK = SERVICE_YEAR.following(7 * SLOTS_PER_DAY)


def forecast_demand(
    spark: SparkSession, data_dir: str, period: Period = NEXT_SLOTS
) -> DataFrame:
    """Forecast demand per zone with both models from the last day's requests, and read back the CSV output."""
    input_paths = map(
        Tables(spark, data_dir).path, ("recent_requests", "zone_centres", "model_nodes")
    )
    return forecasting.forecast_demand(
        spark, *input_paths, create_scratch_dir(spark, "forecast"), period
    ).table


def raw_log_to_forecast(
    spark: SparkSession,
    data_dir: str,
    history: Period = SERVICE_YEAR,
    boosting: BoostingByFeatureSet = QUICK_BOOSTING,
) -> DataFrame:
    """Run the end-to-end pipeline on the raw log: clean, cluster into zones, aggregate, train and forecast."""
    log_path = Tables(spark, data_dir).path("raw_bookings")
    work_path = create_scratch_dir(spark, "log-to-forecast")
    return run_forecast_pipeline(
        spark, log_path, work_path, history, boosting=boosting
    ).table


def forecast_calendar_week(
    spark: SparkSession, data_dir: str, period: Period = NEXT_WEEK
) -> DataFrame:
    """Write and return the calendar model's one-week forecast for every zone, including zones without history."""
    input_paths = map(
        Tables(spark, data_dir).path, ("zone_demand", "zone_centres", "model_nodes")
    )
    return forecasting.forecast_by_calendar(
        spark, *input_paths, create_scratch_dir(spark, "forecast"), period
    )


def forecast_recursive_day(
    spark: SparkSession, data_dir: str, period: Period = NEXT_DAY
) -> DataFrame:
    """Write and return a recursive 24-hour forecast for every zone in the demand history."""
    input_paths = map(Tables(spark, data_dir).path, ("zone_demand", "model_nodes"))
    return forecasting.forecast_recursively(
        spark, *input_paths, create_scratch_dir(spark, "forecast"), period
    )


def forecast_with_fallback(
    spark: SparkSession, data_dir: str, period: Period = NEXT_SLOTS
) -> DataFrame:
    """Forecast with the lag model, falling back to the calendar model for zones without recent history."""
    tables = Tables(spark, data_dir)
    raw_demand_df = tables.read("zone_demand")
    models = (tables.model("calendar"), tables.model("full"))
    zones_df = get_distinct_zones(raw_demand_df, tables.read("zone_centres"))
    return forecasts.forecast_with_fallback(
        deduplicate_demand(raw_demand_df), zones_df, *models, period
    )


def forecast_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand in each ride's drop-off zone for the slot after the ride was requested."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_drop_zone_demand(
        tables.read("ride_requests"), tables.zone_map(), tables.model("calendar")
    )


def allocate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each slot's newly available vehicles to zones by forecast demand, and return the stored table."""
    input_paths = map(
        Tables(spark, data_dir).path, ("ride_requests", "zone_centres", "model_nodes")
    )
    return forecasting.allocate_fleet(
        spark, *input_paths, create_scratch_dir(spark, "allocation")
    ).table


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full history with one-step-ahead predictions from both saved models."""
    input_paths = map(Tables(spark, data_dir).path, ("zone_demand", "model_nodes"))
    return forecasting.score_history(
        spark, *input_paths, create_scratch_dir(spark, "scores")
    )


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 for both saved models on the train and test splits."""
    tables = Tables(spark, data_dir)
    scored_df = forecast_quality.score_history(
        tables.demand(), tables.model("calendar"), tables.model("full")
    )
    return forecast_quality.model_metrics(scored_df)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive forecast on the test split and report errors by zone and horizon."""
    tables = Tables(spark, data_dir)
    return forecast_quality.backtest(tables.demand(), tables.model("full"))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive previous-slot, previous-day and previous-week baselines."""
    return forecast_quality.baseline_errors(Tables(spark, data_dir).demand())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% one-step-ahead prediction intervals on the test split from each zone's training residuals."""
    tables = Tables(spark, data_dir)
    return forecast_quality.prediction_intervals(tables.demand(), tables.model("full"))


def issued_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts against actual demand per model, zone and day."""
    tables = Tables(spark, data_dir)
    return forecast_quality.evaluate_issued_forecasts(
        tables.read("issued_forecasts"), tables.demand()
    )
