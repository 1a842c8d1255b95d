"""Batch inference jobs that use the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, lit

from slotcast.models.registry import load_serving_model
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.models.zone_map import ZoneMap
from slotcast.operators import fleet, forecast_quality, forecasts, grid
from slotcast.operators.features import LABEL, LAGS, to_feature_table
from slotcast.plans.preparation import read_demand, read_demand_loads
from slotcast.plans.results import JobResult, finalize_job
from slotcast.schemas import PICKUP_REQUESTS, RIDES, SLOT_CALENDAR, ZONE, ZONE_CENTRES
from slotcast.settings import Period
from slotcast.sources.storage import materialize
from slotcast.sources.tables import read_table, write_csv, write_table


def load_models(
    spark: SparkSession, models_path: str
) -> tuple[TreeEnsemble, TreeEnsemble]:
    """Load the serving versions of the calendar model and the lag model."""
    return load_serving_model(spark, models_path, "calendar"), load_serving_model(
        spark, models_path, "full"
    )


def forecast_demand(
    spark: SparkSession,
    requests_path: str,
    zone_map_path: str,
    models_path: str,
    output_path: str,
    period: Period,
    every_zone: bool = False,
) -> JobResult:
    """Forecast the period from recent requests with both models, writing CSVs under ``calendar`` and ``recursive``.

    Zones with no requests are excluded unless ``every_zone`` is set. The result contains both forecasts,
    distinguished by ``model_name``.
    """
    requests = read_table(spark, requests_path, PICKUP_REQUESTS)
    zone_map, (calendar_model, lag_model) = ZoneMap.load(
        spark, zone_map_path
    ), load_models(spark, models_path)
    lookback_period = period.preceding(len(forecasts.get_lag_columns(lag_model)))
    counts = materialize(
        grid.count_demand_with_audit(requests, zone_map, lookback_period), "counts"
    )
    forecast_zones = (
        zone_map.to_table(spark) if every_zone else counts.dropna(subset=[ZONE])
    )
    origins = forecasts.build_forecast_origins(
        counts, forecast_zones, lag_model, period
    )

    calendar_forecast = grid.to_demand_grid(
        forecasts.calendar_forecast(origins, calendar_model, period)
    )
    recursive_forecast = to_feature_table(
        forecasts.forecast_from_origins(origins, lag_model, period.slots)
    )
    calendar_forecast = write_csv(
        calendar_forecast, f"{output_path}/calendar"
    ).withColumn("model_name", lit(calendar_model.name))
    recursive_forecast = write_csv(
        recursive_forecast, f"{output_path}/recursive"
    ).withColumn("model_name", lit(lag_model.name))

    combined_df = calendar_forecast.unionByName(
        recursive_forecast.withColumn("day", dayofmonth("ts")), allowMissingColumns=True
    )
    metrics_df = counts.selectExpr(
        "sum(rows) AS requests",
        "sum(if(is_locatable, 0, rows)) AS unusable_rows",
        "sum(if(is_locatable, rows - request_count, 0)) AS rows_without_rider",
    )
    output_df = combined_df.select(
        "model_name", "ts", ZONE, *SLOT_CALENDAR, *LAGS, "rolling_mean", LABEL
    )
    return finalize_job(output_df, output_path, metrics_df.fillna(0).first().asDict())


def forecast_by_calendar(
    spark: SparkSession,
    history_path: str,
    zone_map_path: str,
    models_path: str,
    output_path: str,
    period: Period,
) -> DataFrame:
    """Forecast the period with the calendar model for every zone in the history or map, overwriting the output."""
    zones = grid.get_distinct_zones(
        read_demand_loads(spark, history_path),
        read_table(spark, zone_map_path, ZONE_CENTRES),
    )
    forecast = forecasts.calendar_forecast(
        zones, load_serving_model(spark, models_path, "calendar"), period
    )
    return write_table(grid.to_demand_grid(forecast), output_path)


def forecast_recursively(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    output_path: str,
    period: Period,
) -> DataFrame:
    """Forecast the period recursively with the lag model for every zone in the history, overwriting the output."""
    demand_loads = read_demand_loads(spark, history_path)
    model = load_serving_model(spark, models_path, "full")
    return write_table(
        forecasts.recursive_forecast(
            grid.deduplicate_demand(demand_loads), demand_loads, model, period
        ),
        output_path,
    )


def allocate_fleet(
    spark: SparkSession,
    rides_path: str,
    zone_map_path: str,
    models_path: str,
    output_path: str,
) -> JobResult:
    """Allocate each slot's newly available vehicles to zones, overwrite the output and report how many must move."""
    rides = read_table(spark, rides_path, RIDES)
    zone_map = ZoneMap.load(spark, zone_map_path)
    model = load_serving_model(spark, models_path, "full")
    allocation = write_table(
        fleet.allocate_vehicles(rides, zone_map, model), output_path
    )
    metrics_df = allocation.selectExpr(
        "sum(free_vehicles) AS vehicles",
        "sum(greatest(shortfall, 0)) AS vehicles_to_move",
    )
    return finalize_job(allocation, output_path, metrics_df.fillna(0).first().asDict())


def score_history(
    spark: SparkSession, history_path: str, models_path: str, output_path: str
) -> DataFrame:
    """Compute both models' one-step-ahead predictions for the full history, overwriting the output."""
    predictions = forecast_quality.score_history(
        read_demand(spark, history_path), *load_models(spark, models_path)
    )
    return write_table(predictions, output_path)
