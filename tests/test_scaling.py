"""Scalability tests for query plans, data skew and broadcast thresholds."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from slotcast.operators.cleaning import (
    validate_bookings,
    validate_log,
    to_typed_bookings,
)
from slotcast.operators.dedup import find_duplicates
from slotcast.operators.fleet import allocate_vehicles
from slotcast.operators.lookup import BROADCAST_SETTING, Lookup
from slotcast.queries import bookings, demand, forecasts, zones
from slotcast.queries.standard import Tables
from slotcast.session import session_setting

ROWS = 60_000

JVM_ONLY_QUERIES = [
    bookings.cleaning_funnel,
    bookings.threshold_sensitivity,
    bookings.demand_inflation,
    bookings.approx_heavy_riders,
    zones.zone_flows,
    zones.zone_net_flow,
    zones.service_area_counts,
    demand.grid_completeness,
    demand.monthly_demand_trend,
    demand.demand_pacf,
    demand.zone_demand_correlation,
    forecasts.baseline_errors,
]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def max_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(F.hash(*df.columns)))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_log(spark, hot_ts_expr):
    """Build a one-year booking log in which every third row belongs to rider 7 (the hot key)."""
    uniform_ts_expr = "string(TIMESTAMP_NTZ '2020-03-26' + INTERVAL 500 SECONDS * id)"
    return spark.range(ROWS).selectExpr(
        "id AS row_seq",
        f"if(id % 3 = 0, {hot_ts_expr or uniform_ts_expr}, {uniform_ts_expr}) AS ts",
        "string(if(id % 3 = 0, 7, 100 + id % 5000)) AS number",
        "13D AS pick_lat",
        "77D AS pick_lng",
        "13D AS drop_lat",
        "77.1D AS drop_lng",
    )


@pytest.mark.parametrize(
    "query",
    [zones.zone_pair_distances, zones.zone_spacing],
    ids=lambda query: query.__name__,
)
def test_only_cross_join_is_zone_map_self_join(spark, small_dir, capsys, query):
    plan = get_query_plan(query(spark, small_dir), capsys)
    (cross_join,) = re.findall("(?:Cartesian|NestedLoop).*", plan)
    assert "from_cluster" in cross_join and "FileScan" in plan and "Python" not in plan


def test_cleaning_scans_log_once_and_computes_trip_distance_once(
    spark, small_dir, capsys
):
    validated_df = validate_log(Tables(spark, small_dir).read("raw_bookings")).filter(
        "reason IS DISTINCT FROM 'short_trip'"
    )
    validated_df.collect()
    plan = get_query_plan(validated_df, capsys)
    assert (plan.count("FileScan"), plan.count("ATAN2")) == (1, 1)


def test_assign_zones_avoids_shuffle_and_prunes_columns(spark, small_dir, capsys):
    plan = get_query_plan(zones.assign_zones(spark, small_dir), capsys)
    assert "Exchange" not in plan
    assert "drop_lat" not in plan


@pytest.mark.parametrize(
    "query",
    [demand.demand_decomposition, demand.demand_surges, demand.demand_drift],
    ids=lambda query: query.__name__,
)
def test_demand_patterns_shuffle_once_to_deduplicate_and_once_by_zone(
    spark, small_dir, capsys, query
):
    plan = get_query_plan(query(spark, small_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search("Join|Python", plan)


def test_allocate_vehicles_scans_rides_once_without_joins(spark, small_dir, capsys):
    tables = Tables(spark, small_dir)
    plan = get_query_plan(
        allocate_vehicles(
            tables.read("ride_requests"), tables.zone_map(), tables.model("full")
        ),
        capsys,
    )
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
    ) == (1, 1, 0)


def test_hot_rider_key_does_not_skew_partitions(spark, fixed_partitions):
    assert (
        max_partition_share(
            validate_bookings(to_typed_bookings(make_skewed_log(spark, None)))
        )
        < 1.5 / fixed_partitions
    )


def test_hot_duplicate_key_does_not_skew_partitions(
    spark, fixed_partitions, no_broadcasts
):
    duplicates_df = find_duplicates(make_skewed_log(spark, "NULL"), ["ts", "number"])
    assert duplicates_df.count() == ROWS / 3
    assert max_partition_share(duplicates_df) < 2.5 / fixed_partitions


def test_string_length_counts_towards_broadcast_threshold(spark, no_broadcasts):
    spark.conf.set(BROADCAST_SETTING, "10000")
    assert Lookup(
        spark.range(100).selectExpr("string(id) AS key"), ["key"]
    ).is_broadcast
    assert not Lookup(
        spark.range(100).selectExpr("repeat(string(id), 100) AS key"), ["key"]
    ).is_broadcast


@pytest.mark.parametrize("row_count", [0, 4, 5])
def test_broadcast_decision_is_same_for_known_row_count_and_measured_size(
    spark, row_count
):
    ids_df = spark.range(row_count)
    with session_setting(spark, BROADCAST_SETTING, "64"):
        for df in (ids_df, ids_df.selectExpr("string(id) AS id")):
            assert (
                Lookup.of_counted(df, ["id"], row_count).is_broadcast
                == Lookup(df, ["id"]).is_broadcast
            )
