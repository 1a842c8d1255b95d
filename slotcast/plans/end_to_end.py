"""Restartable end-to-end pipeline from the raw log to a demand forecast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.timeslots import in_period
from slotcast.models.boosting import BOOSTING_DEFAULTS, BoostingSettings
from slotcast.models.zoning import ZONE_COUNT
from slotcast.operators.features import FEATURE_TABLE_SCHEMA, LABEL, LAGS
from slotcast.operators.forecasts import HORIZON
from slotcast.plans.cleaning import clean_bookings, clean_files
from slotcast.plans.forecasting import forecast_demand
from slotcast.plans.preparation import prepare_demand, read_demand_loads
from slotcast.plans.results import JobResult, finalize_job
from slotcast.plans.stages import StageCheck, StageRunner
from slotcast.plans.training import train_models
from slotcast.schemas import (
    DOUBLE,
    LONG,
    TIME,
    ZONE,
    ZONE_CENTRES,
    ZONE_SLOT,
    schema_of,
)
from slotcast.settings import DEFAULT_RULES, SLOTS_PER_DAY, CleaningRules, Period
from slotcast.sources.tables import is_csv_path, read_table, write_table

_PREDICTIONS_SCHEMA = schema_of(pickup_cluster=LONG, ts=TIME, request_count=DOUBLE)


def run_forecast_pipeline(
    spark: SparkSession,
    log_path: str,
    work_path: str,
    history_period: Period,
    horizon: int = HORIZON,
    rules: CleaningRules = DEFAULT_RULES,
    zone_count: int = ZONE_COUNT,
    boosting: Mapping[str, BoostingSettings] = BOOSTING_DEFAULTS,
    check: StageCheck | None = None,
) -> JobResult:
    """Clean a log (a table or a directory of log files), fit zones, train both models and forecast demand.

    The stages write to ``clean``, ``demand``, ``models`` and ``forecast`` under ``work_path``. A rerun resumes
    from the first stage that is incomplete or whose settings changed. The result contains both forecasts for the
    ``horizon`` slots after ``history_period``, with each zone's centre and its request count for the last day.
    """
    runner = StageRunner(spark, work_path, log_path, check)
    forecast_period = history_period.following(horizon)

    def clean(stage_path: str) -> None:
        if is_csv_path(spark, log_path):
            clean_files(
                spark,
                log_path,
                stage_path,
                f"{work_path}/quarantine",
                rules,
                write_table,
            )
        else:
            clean_bookings(spark, log_path, stage_path, rules, write_table)

    def prepare(stage_path: str) -> None:
        prepare_demand(
            spark,
            requests_path,
            f"{stage_path}/zones",
            f"{stage_path}/grid",
            history_period,
            zone_count,
            write=write_table,
        )

    def train(stage_path: str) -> None:
        train_models(spark, f"{demand_path}/grid", stage_path, boosting)

    def predict(stage_path: str) -> None:
        forecast_demand(
            spark,
            requests_path,
            f"{demand_path}/zones",
            models_path,
            stage_path,
            forecast_period,
            every_zone=True,
        )

    requests_path = runner.run("clean", clean, rules)
    demand_path = runner.run("demand", prepare, (history_period, zone_count))
    models_path = runner.run("models", train, dict(boosting))
    forecast_path = runner.run("forecast", predict, horizon)
    return finalize_job(
        _read_combined_forecast(spark, demand_path, forecast_path, forecast_period),
        work_path,
        {"reused": runner.reused},
    )


def _read_combined_forecast(
    spark: SparkSession, demand_path: str, forecast_path: str, forecast_period: Period
) -> DataFrame:
    last_day_totals = (
        read_demand_loads(spark, f"{demand_path}/grid")
        .filter(in_period(forecast_period.preceding(SLOTS_PER_DAY)))
        .groupBy(ZONE)
        .agg(F.sum(LABEL).alias("day_requests"))
    )
    calendar_forecast = read_table(
        spark, f"{forecast_path}/calendar", _PREDICTIONS_SCHEMA
    )
    return (
        read_table(spark, f"{forecast_path}/recursive", FEATURE_TABLE_SCHEMA)
        .withColumnRenamed(LABEL, "full_prediction")
        .join(
            calendar_forecast.withColumnRenamed(LABEL, "calendar_prediction"),
            list(ZONE_SLOT),
        )
        .join(read_table(spark, f"{demand_path}/zones", ZONE_CENTRES), ZONE)
        .join(last_day_totals, ZONE)
        .select(
            *ZONE_SLOT,
            "lat",
            "lng",
            "day_requests",
            *LAGS,
            "calendar_prediction",
            "full_prediction",
        )
    )
