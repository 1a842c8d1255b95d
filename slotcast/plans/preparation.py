"""Jobs that build a dense demand grid from accepted requests and repair existing grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from slotcast.functions.timeslots import in_period
from slotcast.models.zone_map import ZoneMap
from slotcast.models.zoning import ZONE_COUNT, ZONE_SEED, WeightedPickups
from slotcast.operators import grid
from slotcast.operators.zone_reports import sweep_spacing
from slotcast.plans.results import JobResult, finalize_job
from slotcast.schemas import DEMAND_LOADS, PICKUP_REQUESTS
from slotcast.settings import Period
from slotcast.sources.storage import materialize
from slotcast.sources.tables import Writer, read_table, write_csv, write_table


def read_demand_loads(spark: SparkSession, path: str) -> DataFrame:
    """Read a demand history or grid without deduplicating it."""
    return read_table(spark, path, DEMAND_LOADS, optional=["row_seq"])


def read_demand(spark: SparkSession, path: str) -> DataFrame:
    """Read a demand history or grid, deduplicated to one count per zone and slot."""
    return grid.deduplicate_demand(read_demand_loads(spark, path))


def count_requests_by_status(requests: DataFrame, period: Period) -> dict[str, int]:
    """Count the valid requests inside and outside the period, and the invalid rows."""
    is_valid = grid.is_valid_request()
    status_counts = requests.agg(
        count_if(is_valid & in_period(period)).alias("requests_in_period"),
        count_if(is_valid & ~in_period(period)).alias("requests_outside_period"),
        count_if(~is_valid).alias("unusable_rows"),
    )
    return status_counts.first().asDict()


def prepare_demand(
    spark: SparkSession,
    requests_path: str,
    zone_map_path: str,
    grid_path: str,
    period: Period,
    zone_count: int = ZONE_COUNT,
    seed: int = ZONE_SEED,
    spacing_report_path: str | None = None,
    write: Writer = write_csv,
) -> JobResult:
    """Fit and save a zone map from accepted requests, and write their demand grid for the period.

    If ``spacing_report_path`` is set, first write a spacing report for 10 to 90 zones to help choose ``zone_count``.
    """
    requests = read_table(spark, requests_path, PICKUP_REQUESTS)
    pickups = WeightedPickups(requests)
    if spacing_report_path:
        write(sweep_spacing(spark, pickups.sweep()), spacing_report_path)
    zone_map = pickups.fit(zone_count, seed).save(spark, zone_map_path)
    return write_grid(requests, zone_map, grid_path, period, write)


def write_grid(
    requests: DataFrame,
    zone_map: ZoneMap,
    grid_path: str,
    period: Period,
    write: Writer = write_table,
) -> JobResult:
    """Overwrite the demand grid for a period. Fail if the row count observed during the write is not zones x slots."""
    counts = materialize(
        grid.count_demand_with_audit(requests, zone_map, period), "counts"
    )
    observation = Observation()
    dense = grid.densify(
        counts, zone_map.to_table(requests.sparkSession), len(zone_map), period
    )
    stored = write(
        grid.to_demand_grid(dense).observe(observation, count("*").alias("rows")),
        grid_path,
    )
    if (row_count := observation.get["rows"]) != len(zone_map) * period.slots:
        raise grid.IncompleteGridError(
            f"expected {len(zone_map)} zones x {period.slots} slots, but wrote {row_count} rows"
        )
    status_counts = counts.selectExpr(
        "sum(request_count) FILTER (WHERE ts IS NOT NULL) AS requests_in_period",
        "sum(request_count) FILTER (WHERE ts IS NULL AND is_locatable) AS requests_outside_period",
        "sum(rows - if(is_locatable, request_count, 0)) AS unusable_rows",
    )
    return finalize_job(
        stored,
        grid_path,
        {
            "zones": len(zone_map),
            "slots": period.slots,
            **status_counts.fillna(0).first().asDict(),
        },
    )


def repair_grid(spark: SparkSession, history_path: str, output_path: str) -> JobResult:
    """Write the history deduplicated and with missing slots zero-filled, so that each lag step is exactly 30 minutes."""
    loads = read_demand_loads(spark, history_path)
    demand = grid.deduplicate_demand(loads)
    period = grid.get_demand_period(loads)
    if period is None:
        repaired = demand.withColumn("was_missing", lit(False))
        report = {"zones": 0, "slots": 0}
    else:
        zones = grid.get_distinct_zones(loads)
        report = {"zones": zones.count(), "slots": period.slots}
        repaired = grid.densify(demand, zones, report["zones"], period)
        grid.validate_grid_completeness(repaired, report["zones"], period)
    return finalize_job(write_table(repaired, output_path), output_path, report)
