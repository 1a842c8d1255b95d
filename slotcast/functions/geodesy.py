"""Geospatial predicates and distance functions. A point is a (latitude, longitude) pair of column names.

The formulas are Spark SQL strings, which stay close to the mathematical notation and are parsed in one call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from slotcast.settings import BoundingBox

Point = tuple[str, str]

# WGS-84 ellipsoid parameters. Great-circle distances use a sphere with the equatorial radius.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

# Reported distances are converted via miles, using the exact mile and the business's rounded mile.
EXACT_MILE_M = 1609.344
ROUNDED_MILE_M = 1609.34
ROUNDED_MILE_KM = 1.60934

# The mid-latitude series is accurate to 0.05 mm when both coordinate differences are within this threshold.
_SHORT_LINE_DEGREES = 0.5
_SOLVER_STEPS = 56
_SOLVER_TOLERANCE_RADIANS = 1e-8

_A = f"{EQUATORIAL_RADIUS_M!r}D"
_F = f"{FLATTENING!r}D"
_SECOND_ECCENTRICITY_SQ = f"{1 / (1 - FLATTENING) ** 2 - 1!r}D"


def is_valid_point(point: Point) -> Column:
    """Check that the coordinates are valid. Null, NaN and out-of-range values yield false, never null."""
    lat, lng = map(col, point)
    return coalesce(lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0), lit(False))


def is_outside(point: Point, bbox: BoundingBox) -> Column:
    """Check whether the point is outside the bounding box or on its boundary."""
    lat, lng = map(col, point)
    return ~(
        (lat > bbox.min_lat)
        & (lat < bbox.max_lat)
        & (lng > bbox.min_lng)
        & (lng < bbox.max_lng)
    )


def haversine_miles(start: Point, end: Point) -> Column:
    """Compute the great-circle distance in miles."""
    (lat1, lng1), (lat2, lng2) = start, end
    sin_half_dlat = f"sin(radians({lat2} - {lat1}) / 2)"
    sin_half_dlng = f"sin(radians({lng2} - {lng1}) / 2)"
    half_chord = f"sqrt({sin_half_dlat} * {sin_half_dlat} + cos(radians({lat1})) * cos(radians({lat2})) * {sin_half_dlng} * {sin_half_dlng})"
    return (
        expr(f"2 * {_A} * asin(if({half_chord} > 1, 1D, {half_chord}))")
        / ROUNDED_MILE_M
    )


def geodesic_km(start: Point, end: Point) -> Column:
    """Compute the geodesic distance in kilometres using the business's conversion, rounded to two decimals."""
    return F.round(geodesic_metres(start, end) / EXACT_MILE_M * ROUNDED_MILE_KM, 2)


def geodesic_metres(start: Point, end: Point) -> Column:
    """Compute the WGS-84 geodesic distance in metres between any two valid points.

    Nearly all rides are short and use a closed-form formula. Only longer ones need the slower iterative solver.
    """
    (lat1, lng1), (lat2, lng2) = start, end
    lat_span = f"abs({lat2} - {lat1})"
    lng_span = f"least(abs({lng2} - {lng1}), 360 - abs({lng2} - {lng1}))"
    return expr(
        f"""CASE WHEN {lat_span} <= {_SHORT_LINE_DEGREES}D AND {lng_span} <= {_SHORT_LINE_DEGREES}D
                 THEN {_gauss_mid_latitude_sql(lat1, lat2, lng_span)}
                 WHEN {lat_span} + {lng_span} <= 360 THEN {_vincenty_inverse_sql(lat1, lat2, lng_span)} END"""
    )


def _gauss_mid_latitude_sql(lat1: str, lat2: str, lng_span: str) -> str:
    """Build the SQL for Gauss's mid-latitude series, including third-order terms."""
    d_lat = f"radians({lat2} - {lat1})"
    d_lng = f"radians({lng_span})"
    cos_sq = f"((1 + cos(radians({lat1} + {lat2}))) / 2)"
    eta_sq = f"({_SECOND_ECCENTRICITY_SQ} * {cos_sq})"
    eta_tan_sq = f"({_SECOND_ECCENTRICITY_SQ} - {eta_sq})"
    scaled_d_lat = f"({d_lat} / (1 + {eta_sq}))"
    east = f"""{d_lng} * sqrt({cos_sq}) * (1 - {d_lng} * {d_lng} * (1 - {cos_sq}) / 24
                                           + {scaled_d_lat} * {scaled_d_lat} * (1 + {eta_sq} - 9 * {eta_tan_sq}) / 24)"""
    north = f"""{scaled_d_lat} * cos({d_lng} / 2) * (1 + {d_lng} * {d_lng} * {cos_sq} * (1 - 2 * {eta_sq}) / 24
                                             + {scaled_d_lat} * {scaled_d_lat} * ({eta_sq} - {eta_tan_sq}) / 8)"""
    return f"{_A} / (1 - {_F}) / sqrt(1 + {eta_sq}) * hypot({east}, {north})"


def _vincenty_inverse_sql(lat1: str, lat2: str, lng_span: str) -> str:
    """Build the SQL for Vincenty's inverse method (1975), with support for antipodal points.

    Solves for the longitude difference ``omega`` on the auxiliary sphere that maps to the one on the ellipsoid.
    Vincenty's fixed-point iteration diverges for near-antipodal points, so those fall back to bisection.
    """
    reduced_lat1, reduced_lat2 = (
        f"atan((1 - {_F}) * tan(radians({lat})))" for lat in (lat1, lat2)
    )
    endpoints = f"""struct(sin({reduced_lat1}) AS sin1, cos({reduced_lat1}) AS cos1, sin({reduced_lat2}) AS sin2,
                      cos({reduced_lat2}) AS cos2, radians({lng_span}) AS span)"""
    initial_state = f"""struct(ends.span AS omega, ends.span AS low, least(ends.span + {_F} * pi(), pi()) AS high,
                             1D AS miss, 0D AS metres)"""
    step = f"(guess, attempt) -> if(abs(guess.miss) < {_SOLVER_TOLERANCE_RADIANS}, guess, {_solver_step_sql()})"
    return _let(
        "ends",
        endpoints,
        f"aggregate(sequence(1, {_SOLVER_STEPS}), {initial_state}, {step}).metres",
    )


def _solver_step_sql() -> str:
    """Build the SQL for one solver iteration. The lambda variables ``ends`` and ``guess`` must be in scope."""
    # Clamping the second hypot argument keeps the azimuth defined for points at exactly opposite latitudes.
    arc = """struct(
        hypot(ends.cos2 * sin(guess.omega),
              greatest(abs(ends.cos1 * ends.sin2 - ends.sin1 * ends.cos2 * cos(guess.omega)), 1e-11)) AS sine,
        ends.sin1 * ends.sin2 + ends.cos1 * ends.cos2 * cos(guess.omega) AS cosine,
        ends.cos1 * ends.cos2 * sin(guess.omega) AS eastward)"""
    cos_sq_azimuth = "(1 - pow(arc.eastward / arc.sine, 2))"
    line = f"""struct(
        atan2(arc.sine, arc.cosine) AS sigma,
        arc.eastward / arc.sine AS sin_azimuth,
        if({cos_sq_azimuth} < 1e-14, 0D, arc.cosine - 2 * ends.sin1 * ends.sin2 / {cos_sq_azimuth}) AS mid,
        {_F} / 16 * {cos_sq_azimuth} * (4 + {_F} * (4 - 3 * {cos_sq_azimuth})) AS c,
        {_SECOND_ECCENTRICITY_SQ} * {cos_sq_azimuth} AS u_sq)"""
    cos_4sigma_m = "(2 * line.mid * line.mid - 1)"
    series = f"""struct(
        guess.omega - ends.span - (1 - line.c) * {_F} * line.sin_azimuth
            * (line.sigma + line.c * arc.sine * (line.mid + line.c * arc.cosine * {cos_4sigma_m})) AS miss,
        1 + line.u_sq / 16384 * (4096 + line.u_sq * (-768 + line.u_sq * (320 - 175 * line.u_sq))) AS a,
        line.u_sq / 1024 * (256 + line.u_sq * (-128 + line.u_sq * (74 - 47 * line.u_sq))) AS b)"""
    delta_sigma = f"""series.b * arc.sine * (line.mid + series.b / 4 * (arc.cosine * {cos_4sigma_m}
        - series.b / 6 * line.mid * (4 * arc.sine * arc.sine - 3) * (4 * line.mid * line.mid - 3)))"""
    # By Clairaut's relation, the distance changes by a * sin(azimuth) per radian of longitude. This gives
    # a first-order correction for the longitude residual (``miss``).
    next_state = f"""struct(
        if(arc.cosine > -0.99, guess.omega - series.miss,
           (guess.omega + if(series.miss < 0, guess.high, guess.low)) / 2) AS omega,
        if(series.miss < 0, guess.omega, guess.low) AS low,
        if(series.miss < 0, guess.high, guess.omega) AS high,
        series.miss AS miss,
        {_A} * ((1 - {_F}) * series.a * (line.sigma - {delta_sigma}) - line.sin_azimuth * series.miss) AS metres)"""
    return _let("arc", arc, _let("line", line, _let("series", series, next_state)))


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
