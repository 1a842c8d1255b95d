"""Daily incremental updates to the demand tables. Updates write only changed rows and are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slotcast.functions.timeslots import in_period, timestamp_ntz_lit
from slotcast.models.zone_map import ZoneMap
from slotcast.operators import grid
from slotcast.operators.features import LABEL
from slotcast.operators.forecast_quality import get_latest_forecasts
from slotcast.plans.preparation import count_requests_by_status
from slotcast.plans.results import JobResult, finalize_job
from slotcast.schemas import DEMAND, DOUBLE, LONG, TEXT, TIME, ZONE_SLOT, schema_of
from slotcast.settings import SLOTS_PER_DAY, Period
from slotcast.sources.batch_tables import KeyedTable
from slotcast.sources.storage import materialize

_SERIES_SCHEMA = schema_of(
    pickup_cluster=LONG, ts=TIME, request_count=DOUBLE, value_source=TEXT
)


class DemandHistory:
    """Request counts per zone and slot, maintained by daily upserts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, DEMAND, key=ZONE_SLOT, times=["ts"])

    def start_from(self, demand: DataFrame) -> None:
        """Seed a new table with finalized demand. No-op if the table is already initialized."""
        self.table.upsert(demand, 0)

    def merge(
        self, requests: DataFrame, zone_map: ZoneMap, period: Period
    ) -> JobResult:
        """Recompute the period's counts from ``requests`` and upsert them for every zone in the map.

        The result is the full history after the merge, with each row's ``merge_action``.
        """
        counts = grid.densify(
            grid.count_demand(requests, zone_map),
            zone_map.to_table(self.table.spark),
            len(zone_map),
            period,
        )
        joined_df = counts.join(
            _read_period(self.table, period).withColumnRenamed(LABEL, "stored"),
            list(ZONE_SLOT),
            "left",
        )
        changes = materialize(
            joined_df.filter(f"NOT stored <=> {LABEL}").selectExpr(
                *DEMAND.names,
                "if(stored IS NULL, 'inserted', 'updated') AS merge_action",
            ),
            "demand-changes",
        )
        self.table.upsert(changes, self.table.batch_count())
        merged_df = self.table.read().join(changes.drop(LABEL), list(ZONE_SLOT), "left")
        return finalize_job(
            merged_df.fillna({"merge_action": "unchanged"}),
            self.table.path,
            count_requests_by_status(requests, period),
        )


class DemandSeries:
    """Actual and forecast demand in one time series. ``value_source`` is ``actual``, ``forecast`` or ``pending``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, _SERIES_SCHEMA, key=ZONE_SLOT, times=["ts"]
        )

    def record_actuals(self, demand: DataFrame, forecast_period: Period) -> None:
        """Upsert actuals before ``forecast_period`` and fill each zone's missing slots in it with pending rows."""
        actuals = demand.filter(
            col("ts") < timestamp_ntz_lit(forecast_period.start)
        ).withColumn("value_source", lit("actual"))
        pending_slots = (
            grid.build_zone_slot_spine(grid.get_distinct_zones(demand), forecast_period)
            .join(
                _read_period(self.table, forecast_period), list(ZONE_SLOT), "left_anti"
            )
            .withColumns({LABEL: lit(0), "value_source": lit("pending")})
        )
        self.table.upsert(actuals.unionByName(pending_slots), self.table.batch_count())

    def apply_predictions(
        self, forecasts: DataFrame, forecast_period: Period, model_name: str = "full"
    ) -> None:
        """Update the period's existing slots with the model's latest predictions. Actuals are never overwritten."""
        predictions = get_latest_forecasts(
            forecasts.filter(
                (col("model_name") == model_name) & in_period(forecast_period)
            )
        )
        changes = (
            _read_period(self.table, forecast_period)
            .join(predictions, list(ZONE_SLOT))
            .filter(
                f"value_source = 'pending' OR (value_source = 'forecast' AND {LABEL} != predicted_count)"
            )
            .selectExpr(
                *ZONE_SLOT, f"predicted_count AS {LABEL}", "'forecast' AS value_source"
            )
        )
        self.table.upsert(changes, self.table.batch_count())


def _read_period(table: KeyedTable, period: Period) -> DataFrame:
    day_range = (period.first_slot // SLOTS_PER_DAY, period.last_slot // SLOTS_PER_DAY)
    return table.read(days=[day_range]).filter(in_period(period))
