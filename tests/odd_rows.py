"""Edge-case rows for every table. All data, including the malformed strings, is synthetic."""

from math import inf, nan

from slotcast.settings import CITY, COUNTRY, STATE
from tests.rows import (
    AIRPORT,
    HOME,
    MARKET,
    OFFICE,
    STATION,
    at,
    numbered,
    demand_series,
)

_MAX_ID = 2**63 - 1
_LARGE_ZONE_ID = 10**12

_BOOKINGS = [
    # Duplicates, including null keys and a group whose last record is invalid.
    *[(None, None, *HOME, *AIRPORT)] * 3,
    *[("", "", *HOME, *AIRPORT)] * 2,
    *[("2020-06-01 10:00:00", "901", *HOME, *AIRPORT)] * 40,
    ("2020-06-02 10:00:00", "901", *HOME, *AIRPORT),
    ("2020-06-02 10:00:00", "901", None, 77.5, *AIRPORT),
    # The same rider ID in different string formats, all with the same timestamp.
    *[
        ("2020-06-03 10:00:00", raw_id, *OFFICE, *AIRPORT)
        for raw_id in ("902", "0902", " 902", "+902", "902.", "9.02e2")
    ],
    # Boundary, out-of-range and malformed IDs.
    *[
        ("2020-06-04 10:00:00", str(rider_id), *HOME, *AIRPORT)
        for rider_id in (0, _MAX_ID, -(2**63), 2**63)
    ],
    *[
        ("2020-06-04 10:00:00", raw_id, *HOME, *AIRPORT)
        for raw_id in ("903\n", "\t903", "0x10", "1e", "-", " ", "903.5")
    ],
    # Timestamps before the epoch, at the calendar limits, in a daylight-saving gap, or unparseable.
    *[
        (ts, "904", *HOME, *AIRPORT)
        for ts in ("0001-01-01 00:00:00", "1582-10-10 12:00:00", "1969-12-31 23:59:59")
    ],
    *[
        (ts, "904", *MARKET, *HOME)
        for ts in ("1970-01-01 00:03:00", "2020-09-27 03:00:00", "9999-12-31 23:59:59")
    ],
    *[
        (ts, "905", *HOME, *AIRPORT)
        for ts in ("2020-06-05 24:00:00", "2020-06-05 10:00:60", "2020-06-05T10:00:00")
    ],
    *[
        (ts, "905", *HOME, *AIRPORT)
        for ts in ("2020-06-05 10:00:00\n", "0000-06-05 10:00:00", "2020-6-5 10:00:00")
    ],
    # Gaps between bookings that span midnight or days without data.
    ("2020-06-06 23:58:00", "906", *HOME, *AIRPORT),
    ("2020-06-07 00:05:59", "906", *OFFICE, *AIRPORT),
    ("2020-06-07 00:13:59", "906", *STATION, *AIRPORT),
    ("2020-06-07 00:50:00", "906", *HOME, *AIRPORT),
    ("2020-08-07 00:00:00", "906", *STATION, *AIRPORT),
    # Coordinates on bounding-box edges, at the poles, across the antimeridian, with signed zeros, or out of range.
    ("2020-06-08 10:00:00", "907", COUNTRY.min_lat, 77.0, *AIRPORT),
    ("2020-06-09 10:00:00", "907", *HOME, STATE.max_lat, 77.0),
    ("2020-06-10 10:00:00", "907", 13.0, CITY.max_lng, *HOME),
    ("2020-06-11 10:00:00", "907", 90.0, 0.0, 89.9999, 170.0),
    ("2020-06-12 10:00:00", "907", 10.0, 179.9999, 10.0, -179.9999),
    ("2020-06-13 10:00:00", "907", 0.0, 0.0, 0.0, 90.0),
    ("2020-06-13 11:00:00", "907", -0.0, -0.0, 0.0, 0.0),
    ("2020-06-14 10:00:00", "907", inf, 77.0, nan, -inf),
    ("2020-06-15 10:00:00", "907", 90.0001, 77.0, *AIRPORT),
]

_CENTRES = [
    (-7, 20.0, 70.0),
    (_LARGE_ZONE_ID, 20.0, 71.0),
    (60, 30.0, 80.0),
    (61, 30.0, 80.0),
]

_RIDES = [
    # Pickup equidistant from two zone centres; drop-off on two identical centres.
    (at("2020-07-01 10:29:59.999999"), 1, 20.0, 70.5, 30.0, 80.0),
    # Timestamps just inside and outside the one-year period.
    (at("2020-03-25 23:59:59"), 2, *HOME, *HOME),
    (at("2020-03-26 00:00:00"), -2, *HOME, *OFFICE),
    (at("2021-03-26 23:59:59"), _MAX_ID, *HOME, *OFFICE),
    (at("2021-03-27 00:00:00"), 2, *HOME, *OFFICE),
    (at("1969-12-31 23:45:00"), 2, *HOME, *OFFICE),
    (at("2020-09-27 03:10:00"), 2, *HOME, *OFFICE),
    # Latitude and longitude limits, and diagonally adjacent grid cells across the equator.
    (at("2020-07-02 10:00:00"), 3, 90.0, 180.0, 89.0, 10.0),
    (at("2020-07-02 10:00:00"), 3, -90.0, -180.0, -89.0, 10.0),
    (at("2020-07-02 10:00:00"), 3, 0.001, 0.001, -0.001, -0.001),
    (at("2020-07-02 10:00:00"), 4, -0.001, -0.001, 0.0, 0.0),
    (at("2020-07-02 10:00:00"), 5, CITY.min_lat, 77.6, 12.0, 77.0),
]

_LIVE_REQUESTS = [
    (at("2021-03-26 10:39:59.999999"), at("2021-03-26 10:29:59"), 1, 20.0, 70.0),
    (at("2021-03-26 10:40:00"), at("2021-03-26 10:29:59"), 1, 20.0, 70.0),
    (at("2021-03-26 10:30:00"), at("2021-03-26 10:00:00"), 1, 20.0, 70.0),
    (at("2021-03-26 01:00:00"), at("2021-03-29 23:45:00"), 1, 20.0, 70.0),
    (at("2021-03-26 02:00:00"), at("1969-12-31 23:45:00"), 1, 20.0, 70.0),
    *[(at("2021-03-26 23:50:00"), at("2021-03-26 23:45:00"), 2, 20.0, 70.0)] * 30,
    (at("2021-03-26 23:50:00"), at("2021-03-26 23:45:00"), None, 30.0, 80.0),
    (at("2021-03-26 23:50:00"), None, 3, 20.0, 71.0),
    (at("2021-03-26 23:50:00"), at("2021-03-26 23:45:00"), 3, nan, 71.0),
]

_DEMAND = [
    *demand_series(
        -7, "2021-03-23 20:00", [3, 1, None, None, 4, 1, 5, 9, 2, 6, None, 5, 3]
    ),
    *demand_series(-7, "2021-03-23 20:00", [30, 10, None, 7]),
    *demand_series(60, "2021-03-23 18:00", [5] * 20),
    *demand_series(61, "2021-03-24 00:00", [2, 7, 1, 8, 2, 8]),
    *demand_series(62, "2021-03-26 22:30", [4, 0, 9, 50, 60]),
    *demand_series(63, "2021-03-20 00:00", [1]),
    *demand_series(64, "2020-12-31 22:00", [0, 0, 0, 0, 1, 2, 3]),
    *demand_series(64, "2021-03-01 00:00", [9, 8]),
    *demand_series(65, "2021-03-23 12:00", range(30)),
    *demand_series(
        _LARGE_ZONE_ID,
        "2021-03-23 19:00",
        [4_000_000_000 + 1_000_000 * (step * step % 7) for step in range(16)],
    ),
]

_FORECASTS = [
    (-7, at("2021-03-23 20:00"), "full", at("2021-03-23 20:00"), 2.5),
    (-7, at("2021-03-23 20:00"), "full", at("2021-03-23 20:00"), -1.0),
    (-7, at("2021-03-23 20:00"), "full", at("2021-03-23 20:00:01"), 99.0),
    (-7, at("2021-03-23 21:00"), "full", at("2021-03-23 20:00"), 1.0),
    (-7, at("2021-03-27 00:00"), "full", at("2021-03-26 23:00"), 0.0),
    (-7, at("2021-03-27 00:00"), "full", at("2021-03-26 23:30"), nan),
    (-7, at("2021-03-27 00:30"), "full", at("2021-03-26 23:30"), None),
    (-7, at("2021-03-27 01:00"), "calendar", at("2021-03-26 23:30"), 4.0),
    (62, at("2021-03-27 00:00"), "full", at("2021-03-26 23:30"), 7.0),
    (99, at("2021-03-27 00:00"), "full", at("2021-03-26 23:30"), 4.0),
]

_AREAS = [
    (1, None, -inf, inf, -inf, inf),
    (2, "inverted", 14.0, 12.0, 77.0, 78.0),
    (3, "flat", 12.97, 12.97, 77.0, 78.0),
    (4, "on an edge", HOME[0], 13.5, 77.0, 78.0),
    (5, "tiny", HOME[0] - 1e-9, HOME[0] + 1e-9, HOME[1] - 1e-9, HOME[1] + 1e-9),
    (6, "around zero", -0.002, 0.002, -0.002, 0.002),
    (7, "over the pole", 89.5, 95.0, 170.0, 190.0),
    (8, "off the globe", 100.0, 110.0, 0.0, 10.0),
    (9, "a point", 12.0, 12.0, 77.0, 77.0),
]

_NODES = [
    ("full", 900, 1, "lag_3", 1.0),
    ("full", 900, 2, "leaf", -0.25),
    ("full", 900, 3, "pickup_cluster", 0.0),
    ("full", 900, 6, "leaf", 1.5),
    ("full", 900, 7, "leaf", 0.125),
    ("calendar", -1, 1, "leaf", -0.5),
]

EDGE_CASE_ROWS = {
    "raw_bookings": numbered(_BOOKINGS, start=-len(_BOOKINGS)),
    "ride_requests": numbered(_RIDES, start=-len(_RIDES)),
    "recent_requests": _LIVE_REQUESTS,
    "zone_demand": numbered(_DEMAND, start=-len(_DEMAND)),
    "issued_forecasts": _FORECASTS,
    "zone_centres": _CENTRES,
    "service_areas": _AREAS,
    "model_nodes": _NODES,
}
