"""Tests for allocating free vehicles across zones."""

import json
import random
from fractions import Fraction

from slotcast.cli import main
from slotcast.operators.fleet import apportion_vehicles
from slotcast.schemas import (
    DOUBLE,
    LONG,
    MODEL_NODES,
    TIME,
    TYPED_BOOKINGS,
    ZONE_CENTRES,
    schema_of,
)
from slotcast.settings import SLOT
from slotcast.sources.small_tables import create_small_table
from tests.rows import AIRPORT, HOME, OFFICE, at, numbered, write_parquet, values

EXPECTED_DEMAND_SCHEMA = schema_of(
    pickup_cluster=LONG, ts=TIME, expected_demand=DOUBLE, free_vehicles=LONG
)


def compute_targets(spark, slots):
    """Return per-zone vehicle targets for each slot, given as (demand per zone, free vehicles in zone 0)."""
    rows = [
        (zone, at("2021-03-26") + offset * SLOT, float(demand), 0 if zone else vehicles)
        for offset, (demands, vehicles) in enumerate(slots)
        for zone, demand in enumerate(demands)
    ]
    target_rows = iter(
        values(
            apportion_vehicles(create_small_table(spark, rows, EXPECTED_DEMAND_SCHEMA)),
            "ts",
            "pickup_cluster",
            "target_vehicles",
        )
    )
    return [[next(target_rows)[2] for _ in demands] for demands, _ in slots]


def reference_allocation(demands, vehicles):
    shares = [
        vehicles * Fraction(demand) / sum(map(Fraction, demands)) for demand in demands
    ]
    zones_by_remainder = sorted(
        range(len(shares)), key=lambda zone: -(shares[zone] % 1)
    )
    rounded_up_zones = zones_by_remainder[: vehicles - sum(map(int, shares))]
    return [
        int(share) + (zone in rounded_up_zones) for zone, share in enumerate(shares)
    ]


def test_remainder_ties_go_to_lowest_zone_id_and_zero_demand_moves_no_vehicles(spark):
    slots = [
        ([1, 1, 1], 2),
        ([4, 1, 1], 2),
        ([1, 0, 4, 1], 2),
        ([0, 0], 3),
        ([0, 5e-324], 3),
    ]
    assert compute_targets(spark, slots) == [
        [1, 1, 0],
        [2, 0, 0],
        [1, 0, 1, 0],
        [3, 0],
        [0, 3],
    ]


def test_allocation_matches_exact_arithmetic_reference(spark):
    rng = random.Random(0)
    demand_levels = [0, 0.1, 0.25, 1, 1 / 3, 2, 4, 7, 12.5]
    slots = [
        ([1, *rng.choices(demand_levels, k=6)], rng.choice([1, 2, 9, 40, 10**12]))
        for _ in range(300)
    ]
    assert compute_targets(spark, slots) == [
        reference_allocation(*slot) for slot in slots
    ]


def test_allocate_rebalances_vehicles_from_drop_zones_to_pickup_zones(
    spark, tmp_path, capsys
):
    rides = [(at("2021-03-26 08:29:59"), 1, *HOME, *AIRPORT)] * 3 + [
        (at("2021-03-26 09:00"), 2, *OFFICE, *HOME)
    ]
    # The model predicts a base of -1, plus 3 for a pickup one slot earlier and 5 for a pickup three slots earlier.
    nodes = [(0, 1, "lag_1", 1.0), (0, 2, "leaf", -1.0), (0, 3, "leaf", 2.0)]
    nodes += [(1, 1, "lag_3", 1.0), (1, 2, "leaf", 0.0), (1, 3, "leaf", 5.0)]
    input_paths = [
        write_parquet(numbered(rides), TYPED_BOOKINGS, tmp_path / "rides.parquet"),
        write_parquet(
            [(0, *HOME), (1, *OFFICE), (2, *AIRPORT)],
            ZONE_CENTRES,
            tmp_path / "zones.parquet",
        ),
        write_parquet(
            [("full", *node) for node in nodes],
            MODEL_NODES,
            tmp_path / "models.parquet",
        ),
    ]
    main(["allocate", *input_paths, str(tmp_path / "allocation")])

    assert json.loads(capsys.readouterr().out) == {"vehicles": 4, "vehicles_to_move": 3}
    assert values(spark.read.parquet(str(tmp_path / "allocation"))) == [
        (0, at("2021-03-26 08:30"), 2.0, 0, 3, 3),
        (0, at("2021-03-26 09:30"), 4.0, 1, 1, 0),
        (2, at("2021-03-26 08:30"), 0.0, 3, 0, -3),
    ]
