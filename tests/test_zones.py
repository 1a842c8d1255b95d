"""Zone maps, k-means, the demand grid, approximate aggregates per zone and connected components."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from slotcast.models.zone_map import MAX_COMPILED_ZONES, ZoneMap
from slotcast.models.zoning import WeightedPickups
from slotcast.operators import grid
from slotcast.operators.connected_cells import find_expansion_areas
from slotcast.operators.zone_reports import sweep_spacing
from slotcast.plans.preparation import prepare_demand
from slotcast.queries import zones, zones_sql
from slotcast.queries.standard import Tables
from slotcast.schemas import DEMAND, DEMAND_GRID, PICKUP, PICKUP_REQUESTS, ZONE
from slotcast.settings import CITY, Period
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.tables import read_table
from tests.comparison import run_sql
from tests.rows import HOME, MARKET, OFFICE, at, demand_series, write_parquet, values


def make_requests(spark, points):
    rows = [
        (at("2021-03-26"), rider, float(lat), float(lng))
        for rider, (lat, lng) in enumerate(points)
    ]
    return create_small_table(spark, rows, PICKUP_REQUESTS)


def read_points(data_dir, table="ride_requests", columns=PICKUP):
    return (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        .to_pandas()
        .to_numpy()
    )


def find_nearest_centres(points, centres):
    sq_distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def assert_converged_and_sorted(fitted, points):
    centres = fitted[["lat", "lng"]].to_numpy()
    labels, sq_distances = find_nearest_centres(points, centres)
    updated_inertia = sum(
        ((points[labels == zone] - points[labels == zone].mean(axis=0)) ** 2).sum()
        for zone in set(labels)
    )
    assert updated_inertia >= 0.98 * sq_distances.sum()
    assert fitted[ZONE].tolist() == list(range(len(centres)))
    assert centres.tolist() == sorted(centres.tolist())


@pytest.mark.parametrize(
    "zone_count", [1, 7, MAX_COMPILED_ZONES, MAX_COMPILED_ZONES + 1]
)
def test_assigns_nearest_centre_and_breaks_ties_by_lowest_id(spark, zone_count):
    rng = np.random.default_rng(zone_count)
    centres = rng.integers(-8, 8, (zone_count, 2)) * 1.0
    points = rng.integers(-20, 20, (500, 2)) / 2
    zone_map = ZoneMap(
        (3 * index - 5, *centres[index]) for index in reversed(range(zone_count))
    )
    actual = values(zone_map.assign(make_requests(spark, points)), "number", ZONE)
    assert [zone for _, zone in actual] == (
        3 * find_nearest_centres(points, centres)[0] - 5
    ).tolist()


def test_zone_map_rejects_duplicate_zone_ids():
    with pytest.raises(ValueError, match="one centre per zone"):
        ZoneMap([(1, *HOME), (1, *OFFICE)])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_fitted_zones_converge_with_lower_inertia_than_saved_map(
    spark, data_root, size
):
    data_dir = str(data_root / size)
    fitted = zones.fit_zones(spark, data_dir).orderBy(ZONE).toPandas()
    points = read_points(data_dir)
    labels, sq_distances = find_nearest_centres(
        points, fitted[["lat", "lng"]].to_numpy()
    )
    assert len(fitted) == 50
    assert_converged_and_sorted(fitted, points)
    assert fitted["requests"].tolist() == np.bincount(labels, minlength=50).tolist()
    assert fitted["sq_distance"].tolist() == pytest.approx(
        np.bincount(labels, sq_distances, minlength=50)
    )
    assert (
        sq_distances.sum()
        < find_nearest_centres(
            points, read_points(data_dir, "zone_centres", ["lat", "lng"])
        )[1].sum()
    )


def test_zones_initialized_from_cells_converge_on_exact_points(spark, small_dir):
    fitted = WeightedPickups(Tables(spark, small_dir).read("ride_requests")).fit(20)
    assert len(fitted) == 20
    assert_converged_and_sorted(
        fitted.to_table(spark).toPandas(), read_points(small_dir)
    )


def test_sweep_fits_every_zone_count(spark, odd_dir):
    sweep = zones.zone_count_sweep(spark, odd_dir).orderBy("k", ZONE).toPandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(10, 100, 10)}
    for _, fitted in sweep.groupby("k"):
        assert_converged_and_sorted(fitted, read_points(odd_dir))


def test_spacing_counts_centres_within_two_miles(spark):
    zone_maps = {
        3: ZoneMap.numbered([(0, 0), (0, 0.02), (0, 0.1)]),
        1: ZoneMap.numbered([HOME]),
    }
    spacing_df = (
        sweep_spacing(spark, zone_maps)
        .select("k", "avg_near", "avg_far", "min_miles")
        .distinct()
    )
    assert values(spacing_df) == [
        (1, 0, 0, None),
        (3, 1, 2, pytest.approx(1.3834, abs=1e-4)),
    ]


def test_each_distinct_pickup_is_a_centre_when_fewer_than_k(spark):
    assert WeightedPickups(make_requests(spark, [HOME, OFFICE] * 40)).fit() == ZoneMap(
        [(0, *OFFICE), (1, *HOME)]
    )
    assert len(WeightedPickups(make_requests(spark, [])).fit()) == 0


@pytest.mark.parametrize("zone_count", [1, 29])
def test_skewed_pickups_produce_requested_zone_count(spark, zone_count):
    points = [(80 / 4**step, 0) for step in range(30)]
    assert (
        len(WeightedPickups(make_requests(spark, points)).fit(zone_count)) == zone_count
    )


def test_densified_grid_covers_exactly_its_period(spark):
    counts_df = create_small_table(
        spark, demand_series(0, "2021-03-25 22:30", [1, None, 3, 4, None, 6]), DEMAND
    )
    zones_df = ZoneMap.numbered([HOME, OFFICE]).to_table(spark)
    period = Period(at("2021-03-25 23:00"), 4)
    expected = demand_series(0, "2021-03-25 23:00", [0, 3, 4, 0]) + demand_series(
        1, "2021-03-25 23:00", [0] * 4
    )
    assert values(grid.densify(counts_df, zones_df, 2, period)) == [
        (*row, row[2] == 0) for row in expected
    ]


@pytest.mark.parametrize(
    "second_row",
    [
        [],
        demand_series(0, "2021-03-26", [1]),
        demand_series(0, "2021-03-27 00:30", [1]),
        demand_series(1, "2021-03-26 00:30", [1]),
    ],
)
def test_completeness_check_rejects_missing_duplicate_and_unexpected_rows(
    spark, second_row
):
    with pytest.raises(grid.IncompleteGridError):
        grid_df = create_small_table(
            spark, demand_series(0, "2021-03-26", [1]) + second_row, DEMAND
        )
        grid.validate_grid_completeness(grid_df, 1, Period(at("2021-03-26"), 2))


def test_preparation_saves_zone_map_and_reports_excluded_requests(spark, tmp_path):
    rows = [(at("2021-03-26 00:10"), 1, *HOME)] * 2
    rows += [(at("2021-03-26 00:30"), 2, *MARKET), (at("2021-03-28"), 3, *HOME)]
    requests_path = write_parquet(
        [*rows, (None, 4, None, None)], PICKUP_REQUESTS, tmp_path / "requests.parquet"
    )
    map_path, grid_path, spacing_path = (
        str(tmp_path / name) for name in ("zones", "grid", "spacing")
    )
    period = Period(at("2021-03-26"), 2)
    report = prepare_demand(
        spark,
        requests_path,
        map_path,
        grid_path,
        period,
        spacing_report_path=spacing_path,
    ).report

    assert report == {
        "zones": 2,
        "slots": 2,
        "requests_in_period": 3,
        "requests_outside_period": 1,
        "unusable_rows": 1,
    }
    assert ZoneMap.load(spark, map_path) == ZoneMap.numbered([HOME, MARKET])
    written_rows = values(read_table(spark, grid_path, DEMAND_GRID), *DEMAND.names)
    assert written_rows == demand_series(0, "2021-03-26", [2, 0]) + demand_series(
        1, "2021-03-26", [0, 1]
    )
    assert spark.read.csv(spacing_path, header=True).count() == 9 * 2


def test_prepared_grid_counts_each_request_in_its_nearest_zone(spark, small_dir):
    by_zone = zones.prepare_demand(spark, small_dir).groupBy(ZONE, "lat", "lng")
    totals_df = by_zone.agg({"request_count": "sum", "ts": "count"})
    totals = totals_df.orderBy(ZONE).toPandas()
    labels, _ = find_nearest_centres(
        read_points(small_dir), totals[["lat", "lng"]].to_numpy()
    )
    assert totals["count(ts)"].tolist() == [17_568] * 50
    assert (
        totals["sum(request_count)"].tolist()
        == np.bincount(labels, minlength=50).tolist()
    )


def test_rider_estimates_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = run_sql(zones_sql.EXACT_DISTINCT_RIDERS, data_dir).to_pandas()
    estimated = zones.approx_distinct_riders(spark, data_dir).toPandas()
    joined = exact.merge(estimated, "outer", [ZONE, "period_name", "requests"])
    assert len(joined) == len(exact)
    assert (
        (joined["riders_x"] - joined["riders_y"]).abs()
        <= np.maximum(2, 0.05 * joined["riders_x"])
    ).all()


def test_distance_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    lengths = {
        row[ZONE]: row["lengths"]
        for row in run_sql(zones_sql.SORTED_TRIP_LENGTHS, odd_dir).to_pylist()
    }
    actual = values(zones.approx_distance_quantiles(spark, odd_dir))
    assert {zone: ride_count for zone, ride_count, *_ in actual} == {
        zone: len(zone_lengths) for zone, zone_lengths in lengths.items()
    }
    for zone, ride_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, length in enumerate(lengths[zone], start=1)
                if length == estimate
            ]
            assert (
                min(abs(rank - quantile * ride_count) for rank in ranks)
                <= 0.001 * ride_count + 1
            )


def flood_fill(cells):
    unvisited = set(cells)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for row, column in component:
            neighbours = unvisited & {
                (row + dr, column + dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
            }
            unvisited -= neighbours
            component += neighbours
        yield *component[0], len(component), len(component), len(component)


def test_connected_components_merge_across_tiles_of_every_size(spark):
    rng = random.Random(4)
    tile_corner = (5 * 2_048 - 9_000, 9 * 2_048 - 18_000)
    cells = {
        (tile_corner[0] + rng.randint(-70, 70), tile_corner[1] + rng.randint(-70, 70))
        for _ in range(9_000)
    }
    cells |= {
        (round(40 * math.sin(column / 50)) - 800, column)
        for column in range(-3_000, 3_000)
    }
    requests_df = make_requests(
        spark, [((row + 0.5) / 100, (column + 0.5) / 100) for row, column in cells]
    )
    assert values(find_expansion_areas(requests_df, CITY)) == list(flood_fill(cells))
