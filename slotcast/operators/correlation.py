"""Demand autocorrelation and pairwise correlation between zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from slotcast.functions.geodesy import haversine_miles
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.features import LABEL, zone_time_window
from slotcast.schemas import ZONE

MAX_LAG = 10


def autocorrelation(
    demand: DataFrame, by: Sequence[str] = (), max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute ``pairs``, ``acf`` and ``pacf`` of deduplicated demand for each ``lag_no`` from 0, pooled or per zone.

    Lags skip missing slots and never cross zones. Values are centred on the mean of their whole group.
    This needs no second pass, since the sum of products about any centre can be derived from the pairs' means and
    covariance. Both coefficients are null where demand is constant.
    """
    lags = range(1, max_lag + 1)
    lagged_df = demand.withColumns(
        {f"earlier_{lag}": F.lag(LABEL, lag).over(zone_time_window()) for lag in lags}
    )
    product_sums = [
        f"""count(earlier_{lag}) * (covar_pop({LABEL}, earlier_{lag})
            + (regr_avgy({LABEL}, earlier_{lag}) - avg({LABEL})) * (avg(earlier_{lag}) - avg({LABEL})))"""
        for lag in lags
    ]
    sum_of_squares = f"(count(*) * var_pop({LABEL}))"
    summary = lagged_df.groupBy(*by).agg(
        expr(
            f"array(count(*), {', '.join(f'count(earlier_{lag})' for lag in lags)}) AS pair_counts"
        ),
        expr(f"array({sum_of_squares}, {', '.join(product_sums)}) AS products"),
    )
    return (
        summary.withColumn(
            "acfs",
            expr(
                "transform(products, product -> try_divide(nvl(product, 0), products[0]))"
            ),
        )
        .withColumn("pacfs", expr(_durbin_levinson("acfs", max_lag)))
        .selectExpr(
            *by, "posexplode(arrays_zip(pair_counts, acfs, pacfs)) AS (lag_no, at_lag)"
        )
        .selectExpr(
            *by,
            "lag_no",
            "at_lag.pair_counts AS pairs",
            "at_lag.acfs AS acf",
            "at_lag.pacfs AS pacf",
        )
    )


def _durbin_levinson(acf: str, max_lag: int) -> str:
    """Build SQL for the PACF: the last Yule-Walker coefficient of each order, updating ``weights`` recursively."""

    def weighted_sum(lag: str) -> str:
        terms = f"transform(fit.weights, (weight, place) -> weight * {acf}[{lag}])"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"

    phi_kk = f"try_divide({acf}[k] - {weighted_sum('k - 1 - place')}, 1 - {weighted_sum('place + 1')})"
    new_weights = f"zip_with(fit.weights, reverse(fit.weights), (weight, mirrored) -> weight - {phi_kk} * mirrored)"
    return f"""aggregate(
        sequence(1, {max_lag}),
        struct(CAST(array() AS array<double>) AS weights, array({acf}[0]) AS pacf),
        (fit, k) -> struct(concat({new_weights}, array({phi_kk})) AS weights, concat(fit.pacf, array({phi_kk})) AS pacf),
        fit -> fit.pacf)"""


def zone_correlation(demand: DataFrame, zone_map: ZoneMap) -> DataFrame:
    """Return the demand ``correlation`` and distance in ``miles`` for each pair of mapped zones with common slots.

    Each count is shuffled once, by slot. Pairs are exploded from a per-slot array, bounded by the number of zones,
    and partially aggregated in the same codegen stage, so the pairs themselves are never shuffled.
    """
    centres_df = zone_map.to_table(demand.sparkSession)
    pairs = (
        demand.join(broadcast(centres_df), ZONE, "left_semi")
        .groupBy("ts")
        .agg(sort_array(collect_list(struct(ZONE, LABEL))).alias("counts"))
        .selectExpr("counts", "posexplode(counts) AS (place, one)")
        .selectExpr(
            "one.*", "inline(slice(counts, place + 2, size(counts))) AS (cluster_b, b)"
        )
        .toDF("cluster_a", "a", "cluster_b", "b")
    )
    both_have_variance = expr("min(a) < max(a) AND min(b) < max(b)")
    correlation = when(
        both_have_variance,
        expr("try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))"),
    )
    return (
        pairs.groupBy("cluster_a", "cluster_b")
        .agg(count("*").alias("common_slots"), correlation.alias("correlation"))
        .join(broadcast(centres_df.toDF("cluster_a", "lat_a", "lng_a")), "cluster_a")
        .join(broadcast(centres_df.toDF("cluster_b", "lat_b", "lng_b")), "cluster_b")
        .withColumn("miles", haversine_miles(("lat_a", "lng_a"), ("lat_b", "lng_b")))
        .select("cluster_a", "cluster_b", "common_slots", "correlation", "miles")
    )
