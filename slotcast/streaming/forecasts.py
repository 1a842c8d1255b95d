"""Streaming jobs that issue forecasts and track their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from slotcast.functions.timeslots import slot_number, slot_start
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.dedup import keep_first
from slotcast.operators.features import LABEL
from slotcast.operators.forecast_quality import has_prediction
from slotcast.operators.forecasts import HORIZON, get_lag_columns, forecast_from_origins
from slotcast.operators.grid import (
    is_valid_request,
    deduplicate_demand,
    build_zone_slot_spine,
)
from slotcast.operators.lookup import Lookup
from slotcast.schemas import (
    DEMAND_LOADS,
    DOUBLE,
    ISSUED_FORECASTS,
    LIVE_REQUESTS,
    LONG,
    TEXT,
    TIME,
    ZONE,
    ZONE_SLOT,
    schema_of,
)
from slotcast.settings import Period
from slotcast.sources.batch_tables import AppendTable, KeyedTable, get_day_ranges
from slotcast.sources.tables import conform_to_schema
from slotcast.streaming.job import StreamJob, foreach_batch_writer

_ARRIVALS = schema_of(pickup_cluster=LONG, slot=LONG, received_slot=LONG, requests=LONG)

_FORECAST_KEY = ("model_name", ZONE, "ts", "issued_at")
_ERRORS = schema_of(
    model_name=TEXT,
    pickup_cluster=LONG,
    ts=TIME,
    issued_at=TIME,
    predicted_count=DOUBLE,
    request_count=LONG,
    abs_error=DOUBLE,
)


class RollingForecast(StreamJob):
    """Issues a recursive forecast for every zone at the start of each slot in ``schedule``.

    Each forecast uses exactly the requests received before its issue time. It is issued as soon as the input,
    which arrives in ``received_at`` order, passes that time, so results do not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: ZoneMap,
        model: TreeEnsemble,
        schedule: Period,
        steps: int = HORIZON,
    ) -> None:
        super().__init__(spark, path)
        self.zones = zones
        self.model = model
        self.schedule = schedule
        self.steps = steps
        self.arrivals = AppendTable(spark, f"{path}/arrivals", _ARRIVALS)
        self.issues = AppendTable(
            spark, f"{path}/issues", ISSUED_FORECASTS, times=["issued_at"]
        )

    def writers(self, requests: DataFrame) -> dict[str, DataStreamWriter]:
        with_zones = self.zones.assign(
            conform_to_schema(requests, LIVE_REQUESTS).filter(is_valid_request())
        )
        slots = with_zones.select(
            ZONE,
            slot_number("ts").alias("slot"),
            slot_number("received_at").alias("received_slot"),
        )
        return {"issues": slots.writeStream.foreachBatch(self.process)}

    def process(self, requests: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's request counts and issue any forecasts that are now due."""
        self.arrivals.append(
            requests.groupBy(*requests.columns).agg(count("*").alias("requests")),
            batch_id,
        )
        max_received_slot = (
            self.arrivals.read_batch(batch_id).agg(F.max("received_slot")).first()[0]
        )
        if max_received_slot is not None:
            self._issue_up_to(min(max_received_slot, self.schedule.last_slot))

    def finish(self) -> DataFrame:
        """Issue the remaining scheduled forecasts and return the final result."""
        self._issue_up_to(self.schedule.last_slot)
        return self.result()

    def result(self) -> DataFrame:
        return self.issues.read().select(ZONE, "issued_at", "ts", "predicted_count")

    def _issue_up_to(self, last_slot: int) -> None:
        last_issued = self.issues.note()
        first_slot = (
            self.schedule.first_slot
            if last_issued is None
            else max(last_issued + 1, self.schedule.first_slot)
        )
        if first_slot <= last_slot:
            predictions = forecast_from_origins(
                self._origins(Period.of_slots(first_slot, last_slot)),
                self.model,
                self.steps,
            )
            forecasts = predictions.withColumns(
                {"predicted_count": col(LABEL), "model_name": lit(self.model.name)}
            )
            self.issues.append(forecasts, self.issues.batch_count(), note=last_slot)

    def _origins(self, period: Period) -> DataFrame:
        """Build point-in-time lag features for each forecast origin in ``period``.

        Each count fans out only to the few origins that use its slot as a lag and fall after it was received.
        """
        lag_columns = get_lag_columns(self.model)
        issue_slot = col("slot") + col("back")
        lagged_counts = (
            self.arrivals.read()
            .filter(col("slot") >= period.first_slot - len(lag_columns))
            .withColumn("back", explode(sequence(lit(1), lit(len(lag_columns)))))
            .filter(
                issue_slot.between(period.first_slot, period.last_slot)
                & (col("received_slot") < issue_slot)
            )
            .select(ZONE, slot_start(issue_slot).alias("ts"), "back", "requests")
        )
        return (
            lagged_counts.unionByName(
                build_zone_slot_spine(self.zones.to_table(self.spark), period),
                allowMissingColumns=True,
            )
            .groupBy(*ZONE_SLOT)
            .agg(
                *(
                    expr(f"sum(if(back = {lag}, requests, 0)) AS {name}")
                    for lag, name in enumerate(lag_columns, 1)
                )
            )
            .withColumn("issued_at", col("ts"))
        )


class ForecastErrors(StreamJob):
    """Joins a stream of issued forecasts to a stream of actual counts, regardless of which arrives first.

    Either side may still be superseded, by a higher prediction or an earlier load, so an append-only
    stream-stream join would not work. Both sides are deduplicated to one row per key before the join.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.forecasts = AppendTable(
            spark, f"{path}/forecasts", ISSUED_FORECASTS, times=["ts"]
        )
        self.actuals = AppendTable(spark, f"{path}/actuals", DEMAND_LOADS, times=["ts"])
        self.errors = KeyedTable(
            spark, f"{path}/errors", _ERRORS, key=_FORECAST_KEY, times=["ts"]
        )

    def writers(
        self, forecasts: DataFrame, demand: DataFrame
    ) -> dict[str, DataStreamWriter]:
        valid_forecasts = conform_to_schema(forecasts, ISSUED_FORECASTS).filter(
            has_prediction()
        )
        combined = valid_forecasts.unionByName(
            conform_to_schema(demand, DEMAND_LOADS), allowMissingColumns=True
        )
        return {"errors": foreach_batch_writer(combined, self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch from both streams and recompute errors for the affected zones and slots.

        The current batch's rows are already available and all relevant, so only earlier batches are looked up.
        """
        new_forecasts = batch.filter("predicted_count IS NOT NULL").select(
            *ISSUED_FORECASTS.names
        )
        new_actuals = batch.select(*DEMAND_LOADS.names).dropna()
        self.forecasts.append(_get_max_predictions(new_forecasts), batch_id)
        self.actuals.append(keep_first(new_actuals, ZONE_SLOT), batch_id)

        observation = Observation()
        day_ranges = get_day_ranges(
            batch.observe(observation, count("*").alias("rows"))
        )
        affected_keys = (
            Lookup.of_keys(batch, ZONE_SLOT).at_most(observation.get["rows"])
            if day_ranges
            else None
        )
        forecasts = self.forecasts.read(
            batch_id, day_ranges, affected_keys
        ).unionByName(new_forecasts)
        actuals = self.actuals.read(batch_id, day_ranges, affected_keys).unionByName(
            new_actuals
        )
        joined = _get_max_predictions(forecasts).join(
            deduplicate_demand(actuals), list(ZONE_SLOT)
        )
        self.errors.upsert(
            joined.withColumn("abs_error", F.abs(col("predicted_count") - col(LABEL))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.errors.read()


def _get_max_predictions(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy(*_FORECAST_KEY).agg(
        F.max("predicted_count").alias("predicted_count")
    )
