"""Tests for distance functions, checked against numerical integration of the direct geodesic problem."""

import numpy as np
import pytest

from slotcast.functions.geodesy import (
    EQUATORIAL_RADIUS_M,
    FLATTENING,
    geodesic_km,
    geodesic_metres,
    haversine_miles,
)
from slotcast.schemas import DROP, PICKUP, COORDINATE_FIELDS, schema_of
from slotcast.sources.small_tables import create_small_table
from tests.rows import HOME


def compute_distances(spark, distance_expr, rides):
    rides_df = create_small_table(
        spark, rides, schema_of(**COORDINATE_FIELDS)
    ).repartition(1)
    return rides_df.select(distance_expr).toArrow()[0].to_pylist()


def trace_geodesics(lat, azimuth, arc):
    """Return the end points and lengths of geodesics from longitude 0 that span ``arc`` on the auxiliary sphere."""
    reduced_lat = np.arctan((1 - FLATTENING) * np.tan(np.radians(lat)))
    sin_alpha0 = np.sin(azimuth) * np.cos(reduced_lat)
    cos_alpha0 = np.hypot(np.cos(azimuth), np.sin(azimuth) * np.sin(reduced_lat))
    sigma1 = np.arctan2(np.sin(reduced_lat), np.cos(azimuth) * np.cos(reduced_lat))
    sigma2 = sigma1 + arc

    nodes, weights = np.polynomial.legendre.leggauss(40)
    sigma = sigma1[:, None] + arc[:, None] * (nodes + 1) / 2
    length_integrand = np.sqrt(
        1 + (1 / (1 - FLATTENING) ** 2 - 1) * (cos_alpha0[:, None] * np.sin(sigma)) ** 2
    )
    metres = (
        EQUATORIAL_RADIUS_M * (1 - FLATTENING) * (length_integrand @ weights) * arc / 2
    )
    lng_correction = (
        FLATTENING
        * sin_alpha0
        * ((2 - FLATTENING) / (1 + (1 - FLATTENING) * length_integrand) @ weights)
        * arc
        / 2
    )

    spherical_lng = np.arctan2(
        sin_alpha0 * np.sin(sigma2), np.cos(sigma2)
    ) - np.arctan2(sin_alpha0 * np.sin(sigma1), np.cos(sigma1))
    end_lat = np.arctan2(
        cos_alpha0 * np.sin(sigma2),
        (1 - FLATTENING) * np.hypot(cos_alpha0 * np.cos(sigma2), sin_alpha0),
    )
    return (
        np.degrees(end_lat),
        (np.degrees(spherical_lng - lng_correction) + 180) % 360 - 180,
        metres,
    )


ARCS = {
    "within a city": np.linspace(0, 0.012, 400),
    "across continents": np.linspace(0.012, 3, 400),
    "nearly antipodal": np.pi - np.logspace(-9, -0.7, 400),
    "to the opposite latitude": np.full(400, np.pi),
}


@pytest.mark.parametrize("kind", ARCS)
def test_geodesic_distance_is_accurate_to_a_tenth_of_a_millimetre(spark, kind):
    rng, arc = np.random.default_rng(0), ARCS[kind]
    lat = rng.uniform(-89.9, 89.9, len(arc))
    end_lat, end_lng, metres = trace_geodesics(
        lat, rng.uniform(-np.pi, np.pi, len(arc)), arc
    )
    rides = np.column_stack([lat, np.zeros(len(arc)), end_lat, end_lng]).tolist()
    assert compute_distances(
        spark, geodesic_metres(PICKUP, DROP), rides
    ) == pytest.approx(metres, rel=0, abs=1e-4)
    assert compute_distances(
        spark, geodesic_metres(DROP, PICKUP), rides
    ) == pytest.approx(metres, rel=0, abs=1e-4)


def test_degenerate_geodesics(spark):
    half_meridian = 20_003_931.4586
    quarter_equator = EQUATORIAL_RADIUS_M * np.pi / 2
    expected = {
        (*HOME, *HOME): 0,
        (90.0, 0.0, 90.0, 120.0): 0,
        (10.0, 180.0, 10.0, -180.0): 0,
        (0.0, 0.0, 0.0, 90.0): quarter_equator,
        (0.0, 0.0, 0.0, 180.0): half_meridian,
        (90.0, 0.0, -90.0, 0.0): half_meridian,
        (30.0, 10.0, -30.0, -170.0): half_meridian,
    }
    actual = compute_distances(spark, geodesic_metres(PICKUP, DROP), list(expected))
    assert actual == pytest.approx(list(expected.values()), rel=0, abs=1e-3)


def test_geodesic_km_is_converted_from_rounded_miles(spark):
    km_by_drop = {
        (12.97048, 77.59): 0.05,
        (12.97052, 77.59): 0.06,
        (13.0, 77.62): 4.65,
        (28.6139, 77.209): 1732.53,
    }
    assert compute_distances(
        spark, geodesic_km(PICKUP, DROP), [(*HOME, *drop) for drop in km_by_drop]
    ) == list(km_by_drop.values())


def test_missing_coordinates_return_null_distance(spark):
    assert compute_distances(
        spark, geodesic_km(PICKUP, DROP), [(*HOME, None, 77.0), (*HOME, 13.0, np.nan)]
    ) == [None, None]


def test_great_circle_miles(spark):
    actual = compute_distances(
        spark,
        haversine_miles(PICKUP, DROP),
        [(0.0, 0.0, 0.0, 0.02), (8.0, 0.0, -8.0, 180.0)],
    )
    assert actual == pytest.approx([1.38342, 12450.76], rel=1e-5)
