"""Direct forecasts from calendar features and recursive forecasts from lagged demand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, posexplode, when

from slotcast.functions.timeslots import (
    add_slots,
    calendar_fields,
    in_period,
    slot_number,
    slot_start,
    timestamp_ntz_lit,
)
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.features import CALENDAR_FIELDS, LABEL, LAGS, warm_up_rows
from slotcast.operators.fence import fence
from slotcast.operators.grid import build_zone_slot_spine
from slotcast.schemas import DROP, ZONE
from slotcast.settings import SLOT_SECONDS, Period

HORIZON = 3


def predict_slots(
    slots: DataFrame, model: TreeEnsemble, output_col: str = LABEL
) -> DataFrame:
    """Add a calendar model's prediction to rows that have a ``pickup_cluster`` and a slot ``ts``."""
    return slots.withColumns(calendar_fields(CALENDAR_FIELDS)).select(
        *slots.columns, model.prediction().alias(output_col)
    )


def calendar_forecast(
    zones: DataFrame, model: TreeEnsemble, period: Period
) -> DataFrame:
    """Predict ``request_count`` for each distinct zone and slot with a calendar model. No history is required."""
    return predict_slots(build_zone_slot_spine(zones, period), model)


def get_lag_columns(model: TreeEnsemble) -> list[str]:
    """Return the names of the lagged demand columns that seed a recursive forecast, most recent first."""
    return [f"lag_{lag}" for lag in range(1, warm_up_rows(model.rolling_window) + 1)]


def build_forecast_origins(
    demand: DataFrame, zones: DataFrame, model: TreeEnsemble, period: Period
) -> DataFrame:
    """Build a forecast origin for each zone in ``zones``: the period start as ``ts`` and the lags at that time.

    A missing slot gives a null lag. Only the few slots immediately before the period are read from ``demand``.
    """
    lag_cols = get_lag_columns(model)
    slot_lag = period.first_slot - slot_number("ts")
    lag_exprs = [
        F.max(when(slot_lag == lag, col(LABEL))).alias(name)
        for lag, name in enumerate(lag_cols, start=1)
    ]
    return (
        demand.filter(in_period(period.preceding(len(lag_cols))))
        .unionByName(zones.select(ZONE), allowMissingColumns=True)
        .groupBy(ZONE)
        .agg(timestamp_ntz_lit(period.start).alias("ts"), *lag_exprs)
    )


def forecast_from_origins(
    origins: DataFrame, model: TreeEnsemble, steps: int = HORIZON
) -> DataFrame:
    """Forecast ``steps`` slots from each origin, feeding each unrounded prediction into the next slot's lags.

    An origin has a ``pickup_cluster``, the first slot to forecast as ``ts``, and the ``get_lag_columns`` columns,
    where null is treated as zero demand. It yields one row per ``step_no`` with that slot as ``ts``, the lags and
    ``rolling_mean`` used, and the prediction as ``request_count``. All other columns are passed through.

    All steps of an origin run inside one task, so a long horizon adds no shuffle and does not grow the query plan.
    """
    lag_cols = get_lag_columns(model)
    output_cols = (*LAGS, "rolling_mean", LABEL)
    predict = model.predictor()
    features = model.features
    rolling_window = model.rolling_window

    @arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in output_cols)}>>")
    def forecast_steps(
        zone: pa.Array, first_slot: pa.Array, *initial_lags: pa.Array
    ) -> pa.Array:
        lag_values = [values.fill_null(0).to_numpy() for values in initial_lags]
        results = []
        for step in range(steps):
            ts = pa.array(
                (first_slot.to_numpy() + step) * SLOT_SECONDS, pa.timestamp("s")
            )
            calendar = (
                pc.minute(ts),
                pc.hour(ts),
                pc.month(ts),
                pc.quarter(ts),
                pc.day_of_week(ts),
            )
            row = {
                ZONE: zone,
                **dict(zip(CALENDAR_FIELDS, calendar)),
                **dict(zip(LAGS, lag_values)),
            }
            row["rolling_mean"] = sum(lag_values[:rolling_window]) / rolling_window
            row[LABEL] = predict(
                np.array([np.asarray(row[name]) for name in features], np.float64)
            )
            lag_values = [row[LABEL], *lag_values[:-1]]
            results.append([row[name] for name in output_cols])
        field_arrays = (
            np.array(results).transpose(1, 2, 0).reshape(len(output_cols), -1)
        )
        offsets = np.arange(len(zone) + 1, dtype=np.int32) * steps
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(field_arrays), output_cols)
        )

    passthrough_cols = [
        name for name in origins.columns if name not in (*lag_cols, *output_cols)
    ]
    forecasts = forecast_steps(
        ZONE, slot_number("ts"), *(col(name).cast("double") for name in lag_cols)
    )
    return (
        origins.select(
            *passthrough_cols, posexplode(forecasts).alias("step", "forecast")
        )
        .withColumn("ts", add_slots("ts", col("step")))
        .select(*passthrough_cols, (col("step") + 1).alias("step_no"), "forecast.*")
    )


def recursive_forecast(
    demand: DataFrame, zones: DataFrame, model: TreeEnsemble, period: Period
) -> DataFrame:
    """Run ``forecast_from_origins`` over the period for each zone in ``zones``, starting from deduplicated demand."""
    return forecast_from_origins(
        build_forecast_origins(demand, zones, model, period), model, period.slots
    )


def forecast_with_fallback(
    demand: DataFrame,
    zones: DataFrame,
    calendar_model: TreeEnsemble,
    lag_model: TreeEnsemble,
    period: Period,
) -> DataFrame:
    """Forecast each zone in ``zones`` recursively, falling back to the calendar model if any lag is missing."""
    origins = build_forecast_origins(demand, zones, lag_model, period)
    has_all_lags = " AND ".join(
        f"{name} IS NOT NULL" for name in get_lag_columns(lag_model)
    )

    def with_model_name(forecast: DataFrame, model: TreeEnsemble) -> DataFrame:
        return forecast.select(ZONE, "ts", lit(model.name).alias("model_name"), LABEL)

    lag_forecast = forecast_from_origins(
        origins.filter(has_all_lags), lag_model, period.slots
    )
    fallback_forecast = calendar_forecast(
        origins.filter(f"NOT ({has_all_lags})"), calendar_model, period
    )
    return with_model_name(lag_forecast, lag_model).unionByName(
        with_model_name(fallback_forecast, calendar_model)
    )


def forecast_drop_zone_demand(
    rides: DataFrame, zones: ZoneMap, model: TreeEnsemble
) -> DataFrame:
    """Predict ``expected_demand`` in each ride's ``drop_cluster`` for the ``next_slot``, keyed by ``row_seq``."""
    arrivals = rides.select(
        "row_seq",
        zones.zone_of(DROP).alias(ZONE),
        slot_start(slot_number("ts") + 1).alias("ts"),
    )
    predictions = predict_slots(fence(arrivals), model, "expected_demand")
    return predictions.withColumnsRenamed({ZONE: "drop_cluster", "ts": "next_slot"})
